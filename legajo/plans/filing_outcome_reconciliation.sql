-- Accepted posted filing outcomes (batches judged per kind) whose normalized key matches no
-- contract or termination filing key of the same kind.
WITH r AS (SELECT * FROM filing_results WHERE flujo IN ('alta', 'anexo', 'baja')),
bad AS (
    SELECT DISTINCT flujo, batch_id FROM r
    WHERE fecha_contrato IS NULL OR rut IS NULL OR estado IS NULL OR detalle IS NULL OR (CASE WHEN regexp_full_match(fecha_contrato, '\d{4}-\d{1,2}-\d{1,2}') THEN try_strptime(fecha_contrato, '%Y-%m-%d')::DATE END) IS NULL
), posted AS (
    SELECT r.flujo, r.batch_id, rut || '_' || strftime(CASE WHEN regexp_full_match(fecha_contrato, '\d{4}-\d{1,2}-\d{1,2}') THEN try_strptime(fecha_contrato, '%Y-%m-%d')::DATE END, '%Y-%m-%d') AS id, rut, CASE WHEN regexp_full_match(fecha_contrato, '\d{4}-\d{1,2}-\d{1,2}') THEN try_strptime(fecha_contrato, '%Y-%m-%d')::DATE END AS fecha_contrato,
           estado, replace(regexp_replace(rut || '_' || strftime(CASE WHEN regexp_full_match(fecha_contrato, '\d{4}-\d{1,2}-\d{1,2}') THEN try_strptime(fecha_contrato, '%Y-%m-%d')::DATE END, '%Y-%m-%d'), '^\s+|\s+$', '', 'g'), '.', '') AS clave
    FROM r WHERE NOT EXISTS (SELECT 1 FROM bad b WHERE b.flujo = r.flujo AND b.batch_id = r.batch_id)
), k AS (
    SELECT flujo, rut_trabajador AS rut,
           CASE WHEN flujo = 'alta' THEN coalesce(coalesce(CASE WHEN regexp_full_match(substr(replace(regexp_replace(fecha_suscrpcion, '^\s+|\s+$', '', 'g'), '/', '-'), 1, 10), '\d{4}-\d{1,2}-\d{1,2}') THEN try_strptime(substr(replace(regexp_replace(fecha_suscrpcion, '^\s+|\s+$', '', 'g'), '/', '-'), 1, 10), '%Y-%m-%d')::DATE END, CASE WHEN regexp_full_match(substr(replace(regexp_replace(fecha_suscrpcion, '^\s+|\s+$', '', 'g'), '/', '-'), 1, 10), '\d{1,2}-\d{1,2}-\d{4}') THEN try_strptime(substr(replace(regexp_replace(fecha_suscrpcion, '^\s+|\s+$', '', 'g'), '/', '-'), 1, 10), '%m-%d-%Y')::DATE END, CASE WHEN regexp_full_match(substr(replace(regexp_replace(fecha_suscrpcion, '^\s+|\s+$', '', 'g'), '/', '-'), 1, 10), '\d{1,2}-\d{1,2}-\d{4}') THEN try_strptime(substr(replace(regexp_replace(fecha_suscrpcion, '^\s+|\s+$', '', 'g'), '/', '-'), 1, 10), '%d-%m-%Y')::DATE END), coalesce(CASE WHEN regexp_full_match(substr(replace(regexp_replace(fecha_ini_relaboral, '^\s+|\s+$', '', 'g'), '/', '-'), 1, 10), '\d{4}-\d{1,2}-\d{1,2}') THEN try_strptime(substr(replace(regexp_replace(fecha_ini_relaboral, '^\s+|\s+$', '', 'g'), '/', '-'), 1, 10), '%Y-%m-%d')::DATE END, CASE WHEN regexp_full_match(substr(replace(regexp_replace(fecha_ini_relaboral, '^\s+|\s+$', '', 'g'), '/', '-'), 1, 10), '\d{1,2}-\d{1,2}-\d{4}') THEN try_strptime(substr(replace(regexp_replace(fecha_ini_relaboral, '^\s+|\s+$', '', 'g'), '/', '-'), 1, 10), '%m-%d-%Y')::DATE END, CASE WHEN regexp_full_match(substr(replace(regexp_replace(fecha_ini_relaboral, '^\s+|\s+$', '', 'g'), '/', '-'), 1, 10), '\d{1,2}-\d{1,2}-\d{4}') THEN try_strptime(substr(replace(regexp_replace(fecha_ini_relaboral, '^\s+|\s+$', '', 'g'), '/', '-'), 1, 10), '%d-%m-%Y')::DATE END))
                WHEN flujo = 'anexo' THEN coalesce(CASE WHEN regexp_full_match(substr(replace(regexp_replace(fecha_suscrpcion, '^\s+|\s+$', '', 'g'), '/', '-'), 1, 10), '\d{4}-\d{1,2}-\d{1,2}') THEN try_strptime(substr(replace(regexp_replace(fecha_suscrpcion, '^\s+|\s+$', '', 'g'), '/', '-'), 1, 10), '%Y-%m-%d')::DATE END, CASE WHEN regexp_full_match(substr(replace(regexp_replace(fecha_suscrpcion, '^\s+|\s+$', '', 'g'), '/', '-'), 1, 10), '\d{1,2}-\d{1,2}-\d{4}') THEN try_strptime(substr(replace(regexp_replace(fecha_suscrpcion, '^\s+|\s+$', '', 'g'), '/', '-'), 1, 10), '%m-%d-%Y')::DATE END, CASE WHEN regexp_full_match(substr(replace(regexp_replace(fecha_suscrpcion, '^\s+|\s+$', '', 'g'), '/', '-'), 1, 10), '\d{1,2}-\d{1,2}-\d{4}') THEN try_strptime(substr(replace(regexp_replace(fecha_suscrpcion, '^\s+|\s+$', '', 'g'), '/', '-'), 1, 10), '%d-%m-%Y')::DATE END) END AS fecha
    FROM contracts
    UNION ALL
    SELECT 'baja', rut, coalesce(CASE WHEN regexp_full_match(substr(replace(regexp_replace(fechafiniquito, '^\s+|\s+$', '', 'g'), '/', '-'), 1, 10), '\d{4}-\d{1,2}-\d{1,2}') THEN try_strptime(substr(replace(regexp_replace(fechafiniquito, '^\s+|\s+$', '', 'g'), '/', '-'), 1, 10), '%Y-%m-%d')::DATE END, CASE WHEN regexp_full_match(substr(replace(regexp_replace(fechafiniquito, '^\s+|\s+$', '', 'g'), '/', '-'), 1, 10), '\d{1,2}-\d{1,2}-\d{4}') THEN try_strptime(substr(replace(regexp_replace(fechafiniquito, '^\s+|\s+$', '', 'g'), '/', '-'), 1, 10), '%m-%d-%Y')::DATE END, CASE WHEN regexp_full_match(substr(replace(regexp_replace(fechafiniquito, '^\s+|\s+$', '', 'g'), '/', '-'), 1, 10), '\d{1,2}-\d{1,2}-\d{4}') THEN try_strptime(substr(replace(regexp_replace(fechafiniquito, '^\s+|\s+$', '', 'g'), '/', '-'), 1, 10), '%d-%m-%Y')::DATE END) FROM terminations
), offered AS (
    SELECT DISTINCT flujo, CASE WHEN rut IS NOT NULL THEN regexp_replace(replace(rut, '.', ''), '^\s+|\s+$', '', 'g') || '_' || coalesce(strftime(fecha, '%Y-%m-%d'), '') END AS clave FROM k
)
SELECT flujo, batch_id, id, rut, fecha_contrato, estado, clave FROM posted p
WHERE NOT EXISTS (SELECT 1 FROM offered o WHERE o.flujo = p.flujo AND o.clave = p.clave)
