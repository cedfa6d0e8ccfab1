-- Policy columns of every hire contract row.
SELECT rut_trabajador,
       CASE WHEN declaracion_discapacidad = '1' THEN fecha_suscrpcion ELSE '' END AS NOTIFICACION_DISCAPACIDAD,
       CASE WHEN declaracion_invalidez = '1' THEN fecha_suscrpcion ELSE '' END AS NOTIFICACION_INVALIDEZ,
       CASE WHEN declaracion_discapacidad = '0' THEN 'No' WHEN declaracion_discapacidad = '1' THEN 'Si' ELSE declaracion_discapacidad END AS DECLARACION_DISCAPACIDAD,
       CASE WHEN declaracion_invalidez = '0' THEN 'No' WHEN declaracion_invalidez = '1' THEN 'Si' ELSE declaracion_invalidez END AS DECLARACION_INVALIDEZ,
       CASE WHEN est = '0' THEN 'No' WHEN est = '1' THEN 'Si' ELSE est END AS EST,
       CASE WHEN subcontratacion = '0' THEN 'No' WHEN subcontratacion = '1' THEN 'Si' ELSE subcontratacion END AS SUBCONTRATACION,
       CAST(coalesce(try_cast(monto_2 AS DECIMAL(18,2)), 0) + coalesce(try_cast(monto_3 AS DECIMAL(18,2)), 0) AS DECIMAL(18,2)) AS MONTO_NO_IMPONIBLE,
       CASE WHEN coalesce(contains(lower(cargo), 'guardia') OR contains(lower(cargo), 'operador cctv') OR contains(lower(cargo), 'recepcionista') OR contains(lower(cargo), 'jefe de grupo'), false) THEN 'Si' ELSE 'No' END AS ARTICULO_38,
       CASE WHEN coalesce(contains(lower(cargo), 'guardia') OR contains(lower(cargo), 'operador cctv') OR contains(lower(cargo), 'recepcionista') OR contains(lower(cargo), 'jefe de grupo'), false) THEN 'Lunes,Martes,Miercoles,Jueves,Viernes,Sabado,Domingo'
            ELSE 'Lunes,Martes,Miercoles,Jueves,Viernes' END AS DISTRIBUCION_JORNADA
FROM contracts WHERE flujo = 'alta'
