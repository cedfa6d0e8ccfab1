-- Contracts whose raw worker RUT matches no master row, and whether only the spelling differs.
SELECT c.flujo, c.rut_trabajador,
       coalesce(EXISTS (SELECT 1 FROM employees e WHERE regexp_replace(replace(e.rut_dv, '.', ''), '^\s+|\s+$', '', 'g') = regexp_replace(replace(c.rut_trabajador, '.', ''), '^\s+|\s+$', '', 'g')), false)
           AS coincide_normalizado
FROM contracts c
WHERE NOT EXISTS (SELECT 1 FROM employees e WHERE e.rut_dv = c.rut_trabajador)
