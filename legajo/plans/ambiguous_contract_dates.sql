-- Signing dates that are not ISO and read as two different valid days month-first and day-first.
WITH p AS (
    SELECT flujo, rut_trabajador, fecha_suscrpcion, substr(replace(regexp_replace(fecha_suscrpcion, '^\s+|\s+$', '', 'g'), '/', '-'), 1, 10) AS s FROM contracts
), r AS (
    SELECT flujo, rut_trabajador, fecha_suscrpcion,
           CASE WHEN regexp_full_match(s, '\d{4}-\d{1,2}-\d{1,2}') THEN try_strptime(s, '%Y-%m-%d')::DATE END AS iso,
           CASE WHEN regexp_full_match(s, '\d{1,2}-\d{1,2}-\d{4}') THEN try_strptime(s, '%m-%d-%Y')::DATE END AS fecha_mes_primero,
           CASE WHEN regexp_full_match(s, '\d{1,2}-\d{1,2}-\d{4}') THEN try_strptime(s, '%d-%m-%Y')::DATE END AS fecha_dia_primero
    FROM p
)
SELECT flujo, rut_trabajador, fecha_suscrpcion, fecha_mes_primero, fecha_dia_primero FROM r
WHERE iso IS NULL AND fecha_mes_primero IS NOT NULL AND fecha_dia_primero IS NOT NULL
  AND fecha_mes_primero <> fecha_dia_primero
