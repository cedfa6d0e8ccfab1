-- Last month's (December 2025 for the default as_of) personnel-folder documents of type
-- 'Certificado Antecedentes', tagged with their requirement, for clients whose timestamps all read strictly.
WITH failed AS (
    SELECT DISTINCT client FROM folder
    WHERE flog IS NOT NULL
      AND (NOT regexp_full_match(flog, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
           OR try_strptime(flog, '%Y-%m-%d %H:%M:%S') IS NULL)
), f AS (
    SELECT client, rut, tipo_documento, nombre_documento,
           try_strptime(flog, '%Y-%m-%d %H:%M:%S') AS flog
    FROM folder
    WHERE tipo_documento IN ('Certificado Antecedentes')
      AND regexp_full_match(flog, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
)
SELECT f.client, f.rut, r.modulo, r.tablero, r.documento_cr_carpeta, f.tipo_documento,
       f.nombre_documento, r.Documentos_subcontrataley, f.flog
FROM f LEFT JOIN requirements r ON r.documento_cr_carpeta2 = f.tipo_documento
WHERE f.flog BETWEEN TIMESTAMP '2025-12-01 00:00:00' AND TIMESTAMP '2025-12-31 23:59:59'
  AND NOT EXISTS (SELECT 1 FROM failed x WHERE x.client = f.client)
