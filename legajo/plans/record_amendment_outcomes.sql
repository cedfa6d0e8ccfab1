-- Accepted 'anexo' outcome batches (no null field, dates written yyyy-M-d), keyed and stamped
-- with the default load time.
WITH r AS (SELECT * FROM filing_results WHERE flujo = 'anexo'),
bad AS (
    SELECT DISTINCT batch_id FROM r
    WHERE fecha_contrato IS NULL OR rut IS NULL OR estado IS NULL OR detalle IS NULL
       OR (CASE WHEN regexp_full_match(fecha_contrato, '\d{4}-\d{1,2}-\d{1,2}') THEN try_strptime(fecha_contrato, '%Y-%m-%d')::DATE END) IS NULL
)
SELECT rut || '_' || strftime(CASE WHEN regexp_full_match(fecha_contrato, '\d{4}-\d{1,2}-\d{1,2}') THEN try_strptime(fecha_contrato, '%Y-%m-%d')::DATE END, '%Y-%m-%d') AS id, rut, CASE WHEN regexp_full_match(fecha_contrato, '\d{4}-\d{1,2}-\d{1,2}') THEN try_strptime(fecha_contrato, '%Y-%m-%d')::DATE END AS fecha_contrato, estado, detalle,
       TIMESTAMP '2026-01-15 12:00:00' AS fecha_carga
FROM r WHERE batch_id NOT IN (SELECT batch_id FROM bad)
