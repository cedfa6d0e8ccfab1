-- Reported tax IDs that the master lacks but that are one typing error away from one of its own.
WITH informes AS (
    SELECT regexp_replace(replace(r, '.', ''), '^\s+|\s+$', '', 'g') AS rut, count(*) AS filas
    FROM (SELECT rut_trabajador AS r FROM contracts UNION ALL SELECT rut FROM terminations
          UNION ALL SELECT rut FROM signatures UNION ALL SELECT rut FROM folder UNION ALL SELECT rut FROM attendance)
    WHERE r IS NOT NULL GROUP BY ALL
), maestro AS (
    SELECT DISTINCT regexp_replace(replace(rut_dv, '.', ''), '^\s+|\s+$', '', 'g') AS rut_maestro FROM employees
), sumas AS (
    SELECT rut, sum(CAST(reverse(split_part(rut, '-', 1))[i] AS INT) * ((i - 1) % 6 + 2)) % 11 AS resto
    FROM informes, unnest(generate_series(1, length(split_part(rut, '-', 1)))) g(i)
    WHERE regexp_full_match(rut, '[0-9]+-[0-9Kk]') GROUP BY rut
)
SELECT i.rut, rut_maestro, filas,
       coalesce(upper(split_part(i.rut, '-', 2)) = CASE resto WHEN 0 THEN '0' WHEN 1 THEN 'K' ELSE CAST(11 - resto AS VARCHAR) END, false) AS digito_correcto
FROM informes i JOIN maestro m ON abs(length(i.rut) - length(rut_maestro)) <= 1 AND damerau_levenshtein(i.rut, rut_maestro) = 1
LEFT JOIN sumas s ON s.rut = i.rut
WHERE i.rut NOT IN (SELECT rut_maestro FROM maestro WHERE rut_maestro IS NOT NULL)
