-- Last month's (December 2025 for the default as_of) worker-signed employment contracts,
-- fanned out to the requirements they satisfy, for clients whose timestamps all read strictly.
WITH failed AS (
    SELECT DISTINCT client FROM signatures
    WHERE flog IS NOT NULL
      AND (NOT regexp_full_match(flog, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
           OR try_strptime(flog, '%Y-%m-%d %H:%M:%S') IS NULL)
), s AS (
    SELECT client, rut, nombre_del_documento,
           CASE WHEN tipo_del_documento = 'AnexoPersonalizado'
                 AND nombre_del_documento = 'KIT PREVENCION DE RIESGOS'
                THEN nombre_del_documento ELSE tipo_del_documento END AS tipo_del_documento,
           try_strptime(flog, '%Y-%m-%d %H:%M:%S') AS flog
    FROM signatures
    WHERE firma_del_colaborador = 'Firmado Colaborador'
      AND regexp_full_match(flog, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
)
SELECT s.client, s.rut, r.modulo, r.tablero, r.documento_cr_carpeta, s.tipo_del_documento,
       s.nombre_del_documento, r.Documentos_subcontrataley, s.flog
FROM s LEFT JOIN requirements r ON r.documento_cr_carpeta2 = s.tipo_del_documento
WHERE s.tipo_del_documento = 'Contrato'
  AND s.flog BETWEEN TIMESTAMP '2025-12-01 00:00:00' AND TIMESTAMP '2025-12-31 23:59:59'
  AND NOT EXISTS (SELECT 1 FROM failed f WHERE f.client = s.client)
