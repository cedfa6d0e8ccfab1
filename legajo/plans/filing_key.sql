-- Filing key of every contract (hire: signing else start date; amendment: signing date)
-- and termination row (termination date).
WITH k AS (
    SELECT flujo, rut_trabajador AS rut,
           CASE WHEN flujo = 'alta' THEN coalesce(coalesce(CASE WHEN regexp_full_match(substr(replace(regexp_replace(fecha_suscrpcion, '^\s+|\s+$', '', 'g'), '/', '-'), 1, 10), '\d{4}-\d{1,2}-\d{1,2}') THEN try_strptime(substr(replace(regexp_replace(fecha_suscrpcion, '^\s+|\s+$', '', 'g'), '/', '-'), 1, 10), '%Y-%m-%d')::DATE END, CASE WHEN regexp_full_match(substr(replace(regexp_replace(fecha_suscrpcion, '^\s+|\s+$', '', 'g'), '/', '-'), 1, 10), '\d{1,2}-\d{1,2}-\d{4}') THEN try_strptime(substr(replace(regexp_replace(fecha_suscrpcion, '^\s+|\s+$', '', 'g'), '/', '-'), 1, 10), '%m-%d-%Y')::DATE END, CASE WHEN regexp_full_match(substr(replace(regexp_replace(fecha_suscrpcion, '^\s+|\s+$', '', 'g'), '/', '-'), 1, 10), '\d{1,2}-\d{1,2}-\d{4}') THEN try_strptime(substr(replace(regexp_replace(fecha_suscrpcion, '^\s+|\s+$', '', 'g'), '/', '-'), 1, 10), '%d-%m-%Y')::DATE END), coalesce(CASE WHEN regexp_full_match(substr(replace(regexp_replace(fecha_ini_relaboral, '^\s+|\s+$', '', 'g'), '/', '-'), 1, 10), '\d{4}-\d{1,2}-\d{1,2}') THEN try_strptime(substr(replace(regexp_replace(fecha_ini_relaboral, '^\s+|\s+$', '', 'g'), '/', '-'), 1, 10), '%Y-%m-%d')::DATE END, CASE WHEN regexp_full_match(substr(replace(regexp_replace(fecha_ini_relaboral, '^\s+|\s+$', '', 'g'), '/', '-'), 1, 10), '\d{1,2}-\d{1,2}-\d{4}') THEN try_strptime(substr(replace(regexp_replace(fecha_ini_relaboral, '^\s+|\s+$', '', 'g'), '/', '-'), 1, 10), '%m-%d-%Y')::DATE END, CASE WHEN regexp_full_match(substr(replace(regexp_replace(fecha_ini_relaboral, '^\s+|\s+$', '', 'g'), '/', '-'), 1, 10), '\d{1,2}-\d{1,2}-\d{4}') THEN try_strptime(substr(replace(regexp_replace(fecha_ini_relaboral, '^\s+|\s+$', '', 'g'), '/', '-'), 1, 10), '%d-%m-%Y')::DATE END))
                WHEN flujo = 'anexo' THEN coalesce(CASE WHEN regexp_full_match(substr(replace(regexp_replace(fecha_suscrpcion, '^\s+|\s+$', '', 'g'), '/', '-'), 1, 10), '\d{4}-\d{1,2}-\d{1,2}') THEN try_strptime(substr(replace(regexp_replace(fecha_suscrpcion, '^\s+|\s+$', '', 'g'), '/', '-'), 1, 10), '%Y-%m-%d')::DATE END, CASE WHEN regexp_full_match(substr(replace(regexp_replace(fecha_suscrpcion, '^\s+|\s+$', '', 'g'), '/', '-'), 1, 10), '\d{1,2}-\d{1,2}-\d{4}') THEN try_strptime(substr(replace(regexp_replace(fecha_suscrpcion, '^\s+|\s+$', '', 'g'), '/', '-'), 1, 10), '%m-%d-%Y')::DATE END, CASE WHEN regexp_full_match(substr(replace(regexp_replace(fecha_suscrpcion, '^\s+|\s+$', '', 'g'), '/', '-'), 1, 10), '\d{1,2}-\d{1,2}-\d{4}') THEN try_strptime(substr(replace(regexp_replace(fecha_suscrpcion, '^\s+|\s+$', '', 'g'), '/', '-'), 1, 10), '%d-%m-%Y')::DATE END) END AS fecha
    FROM contracts
    UNION ALL
    SELECT 'baja', rut, coalesce(CASE WHEN regexp_full_match(substr(replace(regexp_replace(fechafiniquito, '^\s+|\s+$', '', 'g'), '/', '-'), 1, 10), '\d{4}-\d{1,2}-\d{1,2}') THEN try_strptime(substr(replace(regexp_replace(fechafiniquito, '^\s+|\s+$', '', 'g'), '/', '-'), 1, 10), '%Y-%m-%d')::DATE END, CASE WHEN regexp_full_match(substr(replace(regexp_replace(fechafiniquito, '^\s+|\s+$', '', 'g'), '/', '-'), 1, 10), '\d{1,2}-\d{1,2}-\d{4}') THEN try_strptime(substr(replace(regexp_replace(fechafiniquito, '^\s+|\s+$', '', 'g'), '/', '-'), 1, 10), '%m-%d-%Y')::DATE END, CASE WHEN regexp_full_match(substr(replace(regexp_replace(fechafiniquito, '^\s+|\s+$', '', 'g'), '/', '-'), 1, 10), '\d{1,2}-\d{1,2}-\d{4}') THEN try_strptime(substr(replace(regexp_replace(fechafiniquito, '^\s+|\s+$', '', 'g'), '/', '-'), 1, 10), '%d-%m-%Y')::DATE END) FROM terminations
)
SELECT flujo, rut, fecha, CASE WHEN rut IS NOT NULL THEN regexp_replace(replace(rut, '.', ''), '^\s+|\s+$', '', 'g') || '_' || coalesce(strftime(fecha, '%Y-%m-%d'), '') END AS clave FROM k
