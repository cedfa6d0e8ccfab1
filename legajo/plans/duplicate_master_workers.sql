-- Master RUTs with two or more rows: rows, distinct full rows, contracts with that raw RUT.
WITH d AS (
    SELECT rut_dv, count(*) AS filas,
           count(DISTINCT (region1, fecha_nacimiento, nombres, ap_paterno, ap_materno, sexo, nacionalidad)) AS x
    FROM employees GROUP BY rut_dv HAVING count(*) >= 2
), full_rows AS (
    SELECT rut_dv, count(*) AS distintas FROM (SELECT DISTINCT * FROM employees) GROUP BY rut_dv
)
SELECT d.rut_dv, d.filas, f.distintas,
       (SELECT count(*) FROM contracts c WHERE c.rut_trabajador = d.rut_dv) AS contratos
FROM d JOIN full_rows f ON f.rut_dv = d.rut_dv
