-- Every raw tax-ID spelling across seven report columns, normalized, counted, and checked
-- against the normalized employee master.
WITH v AS (
    SELECT rut AS r FROM signatures UNION ALL SELECT rut FROM folder
    UNION ALL SELECT rut FROM attendance UNION ALL SELECT rut_dv FROM employees
    UNION ALL SELECT rut_trabajador FROM contracts UNION ALL SELECT rut FROM terminations
    UNION ALL SELECT rut FROM filing_ledger
), m AS (
    SELECT DISTINCT regexp_replace(replace(rut_dv, '.', ''), '^\s+|\s+$', '', 'g') AS n FROM employees
)
SELECT r AS rut_raw, regexp_replace(replace(r, '.', ''), '^\s+|\s+$', '', 'g') AS rut_normalizado, count(*) AS filas,
       regexp_replace(replace(r, '.', ''), '^\s+|\s+$', '', 'g') IN (SELECT n FROM m WHERE n IS NOT NULL) AS en_maestro
FROM v WHERE r IS NOT NULL GROUP BY r
