-- Enrolled workers per client and site, and how many hold each kit or contract requirement
-- through a worker-signed document in December 2025.
WITH failed AS (
    SELECT DISTINCT client FROM signatures
    WHERE flog IS NOT NULL
      AND (NOT regexp_full_match(flog, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
           OR try_strptime(flog, '%Y-%m-%d %H:%M:%S') IS NULL)
), held AS (
    SELECT DISTINCT client,
           regexp_replace(replace(rut, '.', ''), '^\s+|\s+$', '', 'g') AS rut,
           CASE WHEN tipo_del_documento = 'AnexoPersonalizado'
                 AND nombre_del_documento = 'KIT PREVENCION DE RIESGOS'
                THEN nombre_del_documento ELSE tipo_del_documento END AS documento
    FROM signatures s
    WHERE firma_del_colaborador = 'Firmado Colaborador'
      AND regexp_full_match(flog, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
      AND try_strptime(flog, '%Y-%m-%d %H:%M:%S')
          BETWEEN TIMESTAMP '2025-12-01 00:00:00' AND TIMESTAMP '2025-12-31 23:59:59'
      AND NOT EXISTS (SELECT 1 FROM failed f WHERE f.client = s.client)
), enrolled AS (
    SELECT DISTINCT client, instalacion,
           regexp_replace(replace(rut, '.', ''), '^\s+|\s+$', '', 'g') AS rut
    FROM attendance
    WHERE faceid_enrolado = 'SI' AND rut IS NOT NULL AND instalacion IS NOT NULL
), reqs AS (
    SELECT documento_cr_carpeta2 AS documento, Documentos_subcontrataley FROM requirements
    WHERE documento_cr_carpeta2 IN ('Contrato', 'KIT PREVENCION DE RIESGOS')
)
SELECT e.client, e.instalacion, r.Documentos_subcontrataley,
       count(*) AS enrolled,
       count(h.rut) AS covered,
       count(h.rut) / count(*) AS coverage
FROM enrolled e CROSS JOIN reqs r
LEFT JOIN held h ON h.client = e.client AND h.rut = e.rut AND h.documento = r.documento
GROUP BY e.client, e.instalacion, r.Documentos_subcontrataley
