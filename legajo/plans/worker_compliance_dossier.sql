-- Every contracted or terminated worker with what each report says about them.
WITH w AS (
    SELECT DISTINCT trim(replace(rut_trabajador, '.', ''), ' ' || chr(9) || chr(10) || chr(13)) AS rut FROM contracts WHERE rut_trabajador IS NOT NULL
    UNION SELECT trim(replace(rut, '.', ''), ' ' || chr(9) || chr(10) || chr(13)) FROM terminations WHERE rut IS NOT NULL
), filed AS (
    SELECT flujo, regexp_extract(clave, '^(.*)_[^_]*$', 1) AS rut FROM (
        SELECT flujo, replace(regexp_replace(coalesce(id, regexp_replace(rut, '^\s+|\s+$', '', 'g') || '_' || strftime(fecha_contrato, '%Y-%m-%d')), '^\s+|\s+$', '', 'g'), '.', '') AS clave
        FROM filing_ledger
        WHERE coalesce(lower(regexp_replace(estado, '^\s+|\s+$', '', 'g')) IN ('exitoso', 'terminado', 'ok'), false)
           OR coalesce(estado = 'Error' AND contains(detalle, 'Ya tienes una relación laboral vigente'), false))
), signed AS (
    SELECT trim(replace(rut, '.', ''), ' ' || chr(9) || chr(10) || chr(13)) AS rut, CASE WHEN tipo_del_documento = 'AnexoPersonalizado' AND nombre_del_documento = 'KIT PREVENCION DE RIESGOS'
                THEN nombre_del_documento ELSE tipo_del_documento END AS tipo
    FROM signatures WHERE firma_del_colaborador = 'Firmado Colaborador' AND rut IS NOT NULL
)
SELECT rut,
       EXISTS (SELECT 1 FROM employees e WHERE trim(replace(e.rut_dv, '.', ''), ' ' || chr(9) || chr(10) || chr(13)) = w.rut) AS en_maestro,
       EXISTS (SELECT 1 FROM contracts c WHERE c.flujo = 'alta' AND trim(replace(c.rut_trabajador, '.', ''), ' ' || chr(9) || chr(10) || chr(13)) = w.rut) AS contratado,
       EXISTS (SELECT 1 FROM filed f WHERE f.flujo = 'alta' AND f.rut = w.rut) AS alta_registrada,
       EXISTS (SELECT 1 FROM signed s WHERE s.tipo = 'Contrato' AND s.rut = w.rut) AS contrato_firmado,
       EXISTS (SELECT 1 FROM signed s WHERE s.tipo = 'KIT PREVENCION DE RIESGOS' AND s.rut = w.rut) AS kit_firmado,
       EXISTS (SELECT 1 FROM attendance a WHERE a.faceid_enrolado = 'SI' AND trim(replace(a.rut, '.', ''), ' ' || chr(9) || chr(10) || chr(13)) = w.rut) AS enrolado,
       EXISTS (SELECT 1 FROM terminations t WHERE trim(replace(t.rut, '.', ''), ' ' || chr(9) || chr(10) || chr(13)) = w.rut) AS desvinculado,
       EXISTS (SELECT 1 FROM filed f WHERE f.flujo = 'baja' AND f.rut = w.rut) AS baja_registrada,
       EXISTS (SELECT 1 FROM folder d WHERE d.tipo_documento = 'Finiquito' AND trim(replace(d.rut, '.', ''), ' ' || chr(9) || chr(10) || chr(13)) = w.rut) AS finiquito
FROM w
