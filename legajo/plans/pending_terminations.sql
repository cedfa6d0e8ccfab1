-- Terminations in the seven-column layout, minus keys filed successfully for terminations.
WITH filed AS (
    SELECT DISTINCT flujo, replace(regexp_replace(coalesce(id, regexp_replace(rut, '^\s+|\s+$', '', 'g') || '_' || strftime(fecha_contrato, '%Y-%m-%d')), '^\s+|\s+$', '', 'g'), '.', '') AS id FROM filing_ledger WHERE (coalesce(lower(regexp_replace(estado, '^\s+|\s+$', '', 'g')) IN ('exitoso', 'terminado', 'ok'), false) OR coalesce(estado = 'Error' AND contains(detalle, 'Ya tienes una relación laboral vigente'), false)) AND replace(regexp_replace(coalesce(id, regexp_replace(rut, '^\s+|\s+$', '', 'g') || '_' || strftime(fecha_contrato, '%Y-%m-%d')), '^\s+|\s+$', '', 'g'), '.', '') IS NOT NULL
), prep AS (
    SELECT '76123456-7' AS rut_empresa, rut, fechaingreso, fechafiniquito AS fecharetiro,
           descripcion_causal AS causal, causal_finiquito AS comentario, descuento_afc,
           CASE WHEN rut IS NOT NULL THEN regexp_replace(replace(rut, '.', ''), '^\s+|\s+$', '', 'g') || '_' || coalesce(strftime(coalesce(CASE WHEN regexp_full_match(substr(replace(regexp_replace(fechafiniquito, '^\s+|\s+$', '', 'g'), '/', '-'), 1, 10), '\d{4}-\d{1,2}-\d{1,2}') THEN try_strptime(substr(replace(regexp_replace(fechafiniquito, '^\s+|\s+$', '', 'g'), '/', '-'), 1, 10), '%Y-%m-%d')::DATE END, CASE WHEN regexp_full_match(substr(replace(regexp_replace(fechafiniquito, '^\s+|\s+$', '', 'g'), '/', '-'), 1, 10), '\d{1,2}-\d{1,2}-\d{4}') THEN try_strptime(substr(replace(regexp_replace(fechafiniquito, '^\s+|\s+$', '', 'g'), '/', '-'), 1, 10), '%m-%d-%Y')::DATE END, CASE WHEN regexp_full_match(substr(replace(regexp_replace(fechafiniquito, '^\s+|\s+$', '', 'g'), '/', '-'), 1, 10), '\d{1,2}-\d{1,2}-\d{4}') THEN try_strptime(substr(replace(regexp_replace(fechafiniquito, '^\s+|\s+$', '', 'g'), '/', '-'), 1, 10), '%d-%m-%Y')::DATE END), '%Y-%m-%d'), '') END AS k,
           coalesce(CASE WHEN regexp_full_match(substr(replace(regexp_replace(fechafiniquito, '^\s+|\s+$', '', 'g'), '/', '-'), 1, 10), '\d{4}-\d{1,2}-\d{1,2}') THEN try_strptime(substr(replace(regexp_replace(fechafiniquito, '^\s+|\s+$', '', 'g'), '/', '-'), 1, 10), '%Y-%m-%d')::DATE END, CASE WHEN regexp_full_match(substr(replace(regexp_replace(fechafiniquito, '^\s+|\s+$', '', 'g'), '/', '-'), 1, 10), '\d{1,2}-\d{1,2}-\d{4}') THEN try_strptime(substr(replace(regexp_replace(fechafiniquito, '^\s+|\s+$', '', 'g'), '/', '-'), 1, 10), '%m-%d-%Y')::DATE END, CASE WHEN regexp_full_match(substr(replace(regexp_replace(fechafiniquito, '^\s+|\s+$', '', 'g'), '/', '-'), 1, 10), '\d{1,2}-\d{1,2}-\d{4}') THEN try_strptime(substr(replace(regexp_replace(fechafiniquito, '^\s+|\s+$', '', 'g'), '/', '-'), 1, 10), '%d-%m-%Y')::DATE END) AS primary_date,
           coalesce(CASE WHEN regexp_full_match(substr(replace(regexp_replace(fechafiniquito, '^\s+|\s+$', '', 'g'), '/', '-'), 1, 10), '\d{4}-\d{1,2}-\d{1,2}') THEN try_strptime(substr(replace(regexp_replace(fechafiniquito, '^\s+|\s+$', '', 'g'), '/', '-'), 1, 10), '%Y-%m-%d')::DATE END, CASE WHEN regexp_full_match(substr(replace(regexp_replace(fechafiniquito, '^\s+|\s+$', '', 'g'), '/', '-'), 1, 10), '\d{1,2}-\d{1,2}-\d{4}') THEN try_strptime(substr(replace(regexp_replace(fechafiniquito, '^\s+|\s+$', '', 'g'), '/', '-'), 1, 10), '%m-%d-%Y')::DATE END, CASE WHEN regexp_full_match(substr(replace(regexp_replace(fechafiniquito, '^\s+|\s+$', '', 'g'), '/', '-'), 1, 10), '\d{1,2}-\d{1,2}-\d{4}') THEN try_strptime(substr(replace(regexp_replace(fechafiniquito, '^\s+|\s+$', '', 'g'), '/', '-'), 1, 10), '%d-%m-%Y')::DATE END) AS key_date,
           fechafiniquito AS primary_text
    FROM terminations
)
SELECT rut_empresa, rut, fechaingreso, fecharetiro, causal, comentario, descuento_afc FROM prep p WHERE NOT EXISTS (SELECT 1 FROM filed f WHERE f.flujo = 'baja' AND f.id = p.k)
