-- Accepted portal uploads per client, report and document: attempts, successes, the latest
-- reference time and whether an upload at that time succeeded.
WITH bad AS (
    SELECT DISTINCT batch_id FROM client_results
    WHERE cliente IS NULL OR dominio IS NULL OR endpoint IS NULL OR fecha_referencia IS NULL
       OR estado IS NULL OR detalle IS NULL OR (CASE WHEN regexp_full_match(fecha_referencia, '\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?)?') THEN try_strptime(substr(fecha_referencia, 1, 10) || ' ' || coalesce(nullif(substr(fecha_referencia, 12, 8), ''), '00:00:00'), '%Y-%m-%d %H:%M:%S') + coalesce(to_microseconds(CAST(rpad(substr(regexp_extract(fecha_referencia, '\.(\d+)', 1), 1, 6), 6, '0') AS BIGINT)), INTERVAL 0 SECOND) END) IS NULL
), ok AS (
    SELECT *, CASE WHEN regexp_full_match(fecha_referencia, '\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?)?') THEN try_strptime(substr(fecha_referencia, 1, 10) || ' ' || coalesce(nullif(substr(fecha_referencia, 12, 8), ''), '00:00:00'), '%Y-%m-%d %H:%M:%S') + coalesce(to_microseconds(CAST(rpad(substr(regexp_extract(fecha_referencia, '\.(\d+)', 1), 1, 6), 6, '0') AS BIGINT)), INTERVAL 0 SECOND) END AS ref FROM client_results WHERE batch_id NOT IN (SELECT batch_id FROM bad)
), keyed AS (
    SELECT cliente, endpoint, ref, coalesce(lower(regexp_replace(estado, '^\s+|\s+$', '', 'g')) IN ('exitoso', 'terminado', 'ok'), false) AS success,
           coalesce(id, cliente || '_' || endpoint || '_' || coalesce(rut, '') || '_' || strftime(ref, '%Y-%m-%d')) AS id
    FROM ok
)
SELECT cliente, endpoint, id, count(*) AS intentos, count(*) FILTER (WHERE success) AS exitos,
       max(ref) AS ultima_referencia,
       coalesce(max(ref) FILTER (WHERE success) = max(ref), false) AS ultimo_exitoso
FROM keyed GROUP BY cliente, endpoint, id
