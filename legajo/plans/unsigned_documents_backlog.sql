-- December 2025 documents not signed by the worker, per client, type and signature state.
WITH failed AS (
    SELECT DISTINCT client FROM signatures
    WHERE flog IS NOT NULL
      AND (NOT regexp_full_match(flog, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
           OR try_strptime(flog, '%Y-%m-%d %H:%M:%S') IS NULL)
)
SELECT client, tipo_del_documento, firma_del_colaborador,
       count(DISTINCT id_documento) AS documentos,
       count(DISTINCT regexp_replace(replace(rut, '.', ''), '^\s+|\s+$', '', 'g')) AS trabajadores
FROM signatures s
WHERE regexp_full_match(flog, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
  AND try_strptime(flog, '%Y-%m-%d %H:%M:%S')
      BETWEEN TIMESTAMP '2025-12-01 00:00:00' AND TIMESTAMP '2025-12-31 23:59:59'
  AND firma_del_colaborador IS DISTINCT FROM 'Firmado Colaborador'
  AND NOT EXISTS (SELECT 1 FROM failed f WHERE f.client = s.client)
GROUP BY client, tipo_del_documento, firma_del_colaborador
