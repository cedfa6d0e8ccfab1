-- Every failed check of posted client upload outcomes: null required fields and non-ISO times.
SELECT batch_id, 'cliente' AS flujo, campo, valor FROM (
    SELECT batch_id, 'cliente' AS campo, NULL AS valor FROM client_results WHERE cliente IS NULL
    UNION ALL SELECT batch_id, 'dominio', NULL FROM client_results WHERE dominio IS NULL
    UNION ALL SELECT batch_id, 'endpoint', NULL FROM client_results WHERE endpoint IS NULL
    UNION ALL SELECT batch_id, 'fecha_referencia', NULL FROM client_results WHERE fecha_referencia IS NULL
    UNION ALL SELECT batch_id, 'estado', NULL FROM client_results WHERE estado IS NULL
    UNION ALL SELECT batch_id, 'detalle', NULL FROM client_results WHERE detalle IS NULL
    UNION ALL SELECT batch_id, 'fecha_referencia', fecha_referencia FROM client_results
        WHERE fecha_referencia IS NOT NULL AND (CASE WHEN regexp_full_match(fecha_referencia, '\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?)?') THEN try_strptime(substr(fecha_referencia, 1, 10) || ' ' || coalesce(nullif(substr(fecha_referencia, 12, 8), ''), '00:00:00'), '%Y-%m-%d %H:%M:%S') + coalesce(to_microseconds(CAST(rpad(substr(regexp_extract(fecha_referencia, '\.(\d+)', 1), 1, 6), 6, '0') AS BIGINT)), INTERVAL 0 SECOND) END) IS NULL
)
