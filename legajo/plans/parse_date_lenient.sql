-- Free-form contract and termination dates read leniently: ISO, then month-first, then day-first.
WITH v AS (
    SELECT 'fecha_suscrpcion' AS origen, fecha_suscrpcion AS valor FROM contracts
    UNION ALL SELECT 'fecha_ini_relaboral', fecha_ini_relaboral FROM contracts
    UNION ALL SELECT 'fechafiniquito', fechafiniquito FROM terminations
)
SELECT origen, valor, coalesce(CASE WHEN regexp_full_match(substr(replace(regexp_replace(valor, '^\s+|\s+$', '', 'g'), '/', '-'), 1, 10), '\d{4}-\d{1,2}-\d{1,2}') THEN try_strptime(substr(replace(regexp_replace(valor, '^\s+|\s+$', '', 'g'), '/', '-'), 1, 10), '%Y-%m-%d')::DATE END, CASE WHEN regexp_full_match(substr(replace(regexp_replace(valor, '^\s+|\s+$', '', 'g'), '/', '-'), 1, 10), '\d{1,2}-\d{1,2}-\d{4}') THEN try_strptime(substr(replace(regexp_replace(valor, '^\s+|\s+$', '', 'g'), '/', '-'), 1, 10), '%m-%d-%Y')::DATE END, CASE WHEN regexp_full_match(substr(replace(regexp_replace(valor, '^\s+|\s+$', '', 'g'), '/', '-'), 1, 10), '\d{1,2}-\d{1,2}-\d{4}') THEN try_strptime(substr(replace(regexp_replace(valor, '^\s+|\s+$', '', 'g'), '/', '-'), 1, 10), '%d-%m-%Y')::DATE END) AS fecha FROM v
