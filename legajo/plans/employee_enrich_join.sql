-- Contracts left-joined to the employee master on the raw worker RUT.
SELECT c.flujo, c.rut_trabajador, e.nombres, e.ap_paterno || ' ' || e.ap_materno AS apellidos,
       e.sexo, e.nacionalidad, e.fecha_nacimiento, e.region1 AS faena_region
FROM contracts c LEFT JOIN employees e ON e.rut_dv = c.rut_trabajador
