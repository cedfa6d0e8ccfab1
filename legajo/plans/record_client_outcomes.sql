-- Accepted client upload batches (no null required field, ISO 8601 reference times), keyed
-- and stamped with the default load time.
WITH bad AS (
    SELECT DISTINCT batch_id FROM client_results
    WHERE cliente IS NULL OR dominio IS NULL OR endpoint IS NULL OR fecha_referencia IS NULL
       OR estado IS NULL OR detalle IS NULL OR (CASE WHEN regexp_full_match(fecha_referencia, '\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?)?') THEN try_strptime(substr(fecha_referencia, 1, 10) || ' ' || coalesce(nullif(substr(fecha_referencia, 12, 8), ''), '00:00:00'), '%Y-%m-%d %H:%M:%S') + coalesce(to_microseconds(CAST(rpad(substr(regexp_extract(fecha_referencia, '\.(\d+)', 1), 1, 6), 6, '0') AS BIGINT)), INTERVAL 0 SECOND) END) IS NULL
), ok AS (
    SELECT *, CASE WHEN regexp_full_match(fecha_referencia, '\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?)?') THEN try_strptime(substr(fecha_referencia, 1, 10) || ' ' || coalesce(nullif(substr(fecha_referencia, 12, 8), ''), '00:00:00'), '%Y-%m-%d %H:%M:%S') + coalesce(to_microseconds(CAST(rpad(substr(regexp_extract(fecha_referencia, '\.(\d+)', 1), 1, 6), 6, '0') AS BIGINT)), INTERVAL 0 SECOND) END AS ref FROM client_results WHERE batch_id NOT IN (SELECT batch_id FROM bad)
)
SELECT coalesce(id, cliente || '_' || endpoint || '_' || coalesce(rut, '') || '_' || strftime(ref, '%Y-%m-%d')) AS id,
       cliente, dominio, endpoint, rut, instalacion, cecos, tipo_documento, nombre_documento,
       ref AS fecha_referencia, nombre_archivo, estado, detalle, TIMESTAMP '2026-01-15 12:00:00' AS fecha_carga
FROM ok
