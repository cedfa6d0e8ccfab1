-- Enrolled workers (normalized rut) lacking a worker-signed contract or risk kit in December 2025.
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
), workers AS (
    SELECT DISTINCT client, regexp_replace(replace(rut, '.', ''), '^\s+|\s+$', '', 'g') AS rut
    FROM attendance WHERE faceid_enrolado = 'SI' AND rut IS NOT NULL
), wanted AS (
    SELECT w.client, w.rut, k.documento
    FROM workers w, (VALUES ('Contrato'), ('KIT PREVENCION DE RIESGOS')) k(documento)
)
SELECT client, rut, documento FROM wanted
EXCEPT ALL
SELECT w.client, w.rut, w.documento FROM wanted w
JOIN held h ON h.client = w.client AND h.rut = w.rut AND h.documento = w.documento
