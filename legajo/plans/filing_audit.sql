-- Audit counts per filing kind.
WITH dict AS (
    SELECT dictionary, key, label FROM (
        SELECT dictionary, strip_accents(regexp_replace(code, '^\s+|\s+$', '', 'g')) AS key, label,
               row_number() OVER (PARTITION BY dictionary, strip_accents(regexp_replace(code, '^\s+|\s+$', '', 'g'))
                                  ORDER BY (code = strip_accents(regexp_replace(code, '^\s+|\s+$', '', 'g'))) DESC, code DESC) AS rn
        FROM code_lists) WHERE rn = 1
), filed AS (
    SELECT DISTINCT flujo, replace(regexp_replace(coalesce(id, regexp_replace(rut, '^\s+|\s+$', '', 'g') || '_' || strftime(fecha_contrato, '%Y-%m-%d')), '^\s+|\s+$', '', 'g'), '.', '') AS id FROM filing_ledger WHERE (coalesce(lower(regexp_replace(estado, '^\s+|\s+$', '', 'g')) IN ('exitoso', 'terminado', 'ok'), false) OR coalesce(estado = 'Error' AND contains(detalle, 'Ya tienes una relación laboral vigente'), false)) AND replace(regexp_replace(coalesce(id, regexp_replace(rut, '^\s+|\s+$', '', 'g') || '_' || strftime(fecha_contrato, '%Y-%m-%d')), '^\s+|\s+$', '', 'g'), '.', '') IS NOT NULL
), pa_dec AS (
    SELECT c.* EXCLUDE (comuna, comuna_celebracion, faena_comuna, rem_periodo_pago, rem_forma_pago, grat_forma_pago, rem_afp, rem_anticipo, rem_salud, tipo_jornada, turnos, tipo_contrato, categoria_contrato, afecto_a),
           coalesce(d0.label, c.comuna) AS comuna,
           coalesce(d1.label, c.comuna_celebracion) AS comuna_celebracion,
           coalesce(d2.label, c.faena_comuna) AS faena_comuna,
           coalesce(d3.label, c.rem_periodo_pago) AS rem_periodo_pago,
           coalesce(d4.label, c.rem_forma_pago) AS rem_forma_pago,
           coalesce(d5.label, c.grat_forma_pago) AS grat_forma_pago,
           coalesce(d6.label, c.rem_afp) AS rem_afp,
           coalesce(d7.label, c.rem_anticipo) AS rem_anticipo,
           coalesce(d8.label, c.rem_salud) AS rem_salud,
           coalesce(d9.label, c.tipo_jornada) AS tipo_jornada,
           coalesce(d10.label, c.turnos) AS turnos,
           coalesce(d11.label, c.tipo_contrato) AS tipo_contrato,
           coalesce(d12.label, c.categoria_contrato) AS categoria_contrato,
           coalesce(d13.label, c.afecto_a) AS afecto_a
    FROM contracts c
    LEFT JOIN dict d0 ON d0.dictionary = 'comunas' AND d0.key = strip_accents(regexp_replace(c.comuna, '^\s+|\s+$', '', 'g'))
    LEFT JOIN dict d1 ON d1.dictionary = 'comunas' AND d1.key = strip_accents(regexp_replace(c.comuna_celebracion, '^\s+|\s+$', '', 'g'))
    LEFT JOIN dict d2 ON d2.dictionary = 'comunas' AND d2.key = strip_accents(regexp_replace(c.faena_comuna, '^\s+|\s+$', '', 'g'))
    LEFT JOIN dict d3 ON d3.dictionary = 'rem_periodo_pago' AND d3.key = strip_accents(regexp_replace(c.rem_periodo_pago, '^\s+|\s+$', '', 'g'))
    LEFT JOIN dict d4 ON d4.dictionary = 'rem_forma_pago' AND d4.key = strip_accents(regexp_replace(c.rem_forma_pago, '^\s+|\s+$', '', 'g'))
    LEFT JOIN dict d5 ON d5.dictionary = 'grat_forma_pago' AND d5.key = strip_accents(regexp_replace(c.grat_forma_pago, '^\s+|\s+$', '', 'g'))
    LEFT JOIN dict d6 ON d6.dictionary = 'rem_afp' AND d6.key = strip_accents(regexp_replace(c.rem_afp, '^\s+|\s+$', '', 'g'))
    LEFT JOIN dict d7 ON d7.dictionary = 'rem_anticipo' AND d7.key = strip_accents(regexp_replace(c.rem_anticipo, '^\s+|\s+$', '', 'g'))
    LEFT JOIN dict d8 ON d8.dictionary = 'rem_salud' AND d8.key = strip_accents(regexp_replace(c.rem_salud, '^\s+|\s+$', '', 'g'))
    LEFT JOIN dict d9 ON d9.dictionary = 'tipo_jornada' AND d9.key = strip_accents(regexp_replace(c.tipo_jornada, '^\s+|\s+$', '', 'g'))
    LEFT JOIN dict d10 ON d10.dictionary = 'turnos' AND d10.key = strip_accents(regexp_replace(c.turnos, '^\s+|\s+$', '', 'g'))
    LEFT JOIN dict d11 ON d11.dictionary = 'tipo_contrato' AND d11.key = strip_accents(regexp_replace(c.tipo_contrato, '^\s+|\s+$', '', 'g'))
    LEFT JOIN dict d12 ON d12.dictionary = 'categoria_contrato' AND d12.key = strip_accents(regexp_replace(c.categoria_contrato, '^\s+|\s+$', '', 'g'))
    LEFT JOIN dict d13 ON d13.dictionary = 'afecto_a' AND d13.key = strip_accents(regexp_replace(c.afecto_a, '^\s+|\s+$', '', 'g'))
    WHERE c.flujo = 'alta'
), pa_enr AS (
    SELECT x.*, e.nombres AS m_nombres, e.ap_paterno || ' ' || e.ap_materno AS m_apellidos, e.sexo AS m_sexo,
           e.nacionalidad AS m_nacionalidad, e.fecha_nacimiento AS m_fecha_nacimiento, e.region1 AS m_faena_region
    FROM pa_dec x LEFT JOIN employees e ON e.rut_dv = x.rut_trabajador
), pa AS (
    SELECT 'Servicios Integrales Cordillera SpA' AS NOMBRE_EMPRESA,
           '76123456-7' AS RUT_EMPRESA,
           '12345678-5' AS RUT_REP_LEG,
           'representante@cordillera.example' AS MAIL_REP_LEG,
           '+56 2 2345 6789' AS FONO_REP_LEG,
           'Avenida Los Aromos 1234, Santiago' AS DOMICILIO_REP_LEG,
           comuna_celebracion AS COMUNA_CELEBRACION,
           fecha_suscrpcion AS FECHA_SUSCRPCION,
           rut_trabajador AS RUT_TRABAJADOR,
           dni_trabajador AS DNI_TRABAJADOR,
           m_fecha_nacimiento AS FECHA_NACIMIENTO,
           m_nombres AS NOMBRES,
           m_apellidos AS APELLIDOS,
           m_sexo AS SEXO,
           m_nacionalidad AS NACIONALIDAD,
           email AS EMAIL_TRABAJADOR,
           telefono AS TELEFONO,
           region AS REGION,
           comuna AS COMUNA,
           calle AS CALLE,
           numero AS NUMERO,
           dpto AS DPTO,
           'No' AS CAMBIO_DOMICILIO,
           CASE WHEN declaracion_discapacidad = '0' THEN 'No' WHEN declaracion_discapacidad = '1' THEN 'Si' ELSE declaracion_discapacidad END AS DECLARACION_DISCAPACIDAD,
           CASE WHEN declaracion_discapacidad = '1' THEN fecha_suscrpcion ELSE '' END AS NOTIFICACION_DISCAPACIDAD,
           CASE WHEN declaracion_invalidez = '0' THEN 'No' WHEN declaracion_invalidez = '1' THEN 'Si' ELSE declaracion_invalidez END AS DECLARACION_INVALIDEZ,
           CASE WHEN declaracion_invalidez = '1' THEN fecha_suscrpcion ELSE '' END AS NOTIFICACION_INVALIDEZ,
           cargo AS CARGO_TRABAJADORES,
           funciones AS FUNCIONES,
           CASE WHEN subcontratacion = '0' THEN 'No' WHEN subcontratacion = '1' THEN 'Si' ELSE subcontratacion END AS SUBCONTRATACION,
           rut_empresa_principal AS RUT_EMPRESA_PRINCIPAL,
           CASE WHEN est = '0' THEN 'No' WHEN est = '1' THEN 'Si' ELSE est END AS EST,
           rut_empresa_usuaria AS RUT_EMPRESA_USUARIA,
           m_faena_region AS FAENA_REGION,
           faena_comuna AS FAENA_COMUNA,
           faena_calle AS FAENA_CALLE,
           faena_numero AS FAENA_NUMERO,
           faena_dpto AS FAENA_DPTO,
           sueldo_base AS SUELDO_BASE,
           monto_imponible AS MONTO_IMPONIBLE,
           CAST(coalesce(try_cast(monto_2 AS DECIMAL(18,2)), 0) + coalesce(try_cast(monto_3 AS DECIMAL(18,2)), 0) AS DECIMAL(18,2)) AS MONTO_NO_IMPONIBLE,
           rem_periodo_pago AS REM_PERIODO_PAGO,
           rem_forma_pago AS REM_FORMA_PAGO,
           grat_forma_pago AS GRAT_FORMA_PAGO,
           'Sueldo base mensual más gratificación legal según contrato' AS REM_Y_ASIGNACIONES,
           tipo_jornada AS TIPO_JORNADA,
           CASE WHEN coalesce(contains(lower(cargo), 'guardia') OR contains(lower(cargo), 'operador cctv') OR contains(lower(cargo), 'recepcionista') OR contains(lower(cargo), 'jefe de grupo'), false) THEN 'Si' ELSE 'No' END AS ARTICULO_38,
           nro_resolucion AS NRO_RESOLUCION,
           fecha_resolucion AS FECHA_RESOLUCION,
           CAST(44 AS INTEGER) AS DURACION_JORNADA,
           turnos AS TURNOS,
           CASE WHEN coalesce(contains(lower(cargo), 'guardia') OR contains(lower(cargo), 'operador cctv') OR contains(lower(cargo), 'recepcionista') OR contains(lower(cargo), 'jefe de grupo'), false) THEN 'Lunes,Martes,Miercoles,Jueves,Viernes,Sabado,Domingo' ELSE 'Lunes,Martes,Miercoles,Jueves,Viernes' END AS DISTRIBUCION_JORNADA,
           nro_dias_dist_jor AS DIAS_DIST_JOR,
           '' AS OTRAS_ESTIPULACIONES,
           tipo_contrato AS TIPO_CONTRATO,
           fecha_ini_relaboral AS FECHA_INI_RELABORAL,
           fecha_fin_relaboral AS FECHA_FIN_RELABORAL,
           CASE WHEN rut_trabajador IS NOT NULL THEN regexp_replace(replace(rut_trabajador, '.', ''), '^\s+|\s+$', '', 'g') || '_' || coalesce(strftime(coalesce(coalesce(CASE WHEN regexp_full_match(substr(replace(regexp_replace(fecha_suscrpcion, '^\s+|\s+$', '', 'g'), '/', '-'), 1, 10), '\d{4}-\d{1,2}-\d{1,2}') THEN try_strptime(substr(replace(regexp_replace(fecha_suscrpcion, '^\s+|\s+$', '', 'g'), '/', '-'), 1, 10), '%Y-%m-%d')::DATE END, CASE WHEN regexp_full_match(substr(replace(regexp_replace(fecha_suscrpcion, '^\s+|\s+$', '', 'g'), '/', '-'), 1, 10), '\d{1,2}-\d{1,2}-\d{4}') THEN try_strptime(substr(replace(regexp_replace(fecha_suscrpcion, '^\s+|\s+$', '', 'g'), '/', '-'), 1, 10), '%m-%d-%Y')::DATE END, CASE WHEN regexp_full_match(substr(replace(regexp_replace(fecha_suscrpcion, '^\s+|\s+$', '', 'g'), '/', '-'), 1, 10), '\d{1,2}-\d{1,2}-\d{4}') THEN try_strptime(substr(replace(regexp_replace(fecha_suscrpcion, '^\s+|\s+$', '', 'g'), '/', '-'), 1, 10), '%d-%m-%Y')::DATE END), coalesce(CASE WHEN regexp_full_match(substr(replace(regexp_replace(fecha_ini_relaboral, '^\s+|\s+$', '', 'g'), '/', '-'), 1, 10), '\d{4}-\d{1,2}-\d{1,2}') THEN try_strptime(substr(replace(regexp_replace(fecha_ini_relaboral, '^\s+|\s+$', '', 'g'), '/', '-'), 1, 10), '%Y-%m-%d')::DATE END, CASE WHEN regexp_full_match(substr(replace(regexp_replace(fecha_ini_relaboral, '^\s+|\s+$', '', 'g'), '/', '-'), 1, 10), '\d{1,2}-\d{1,2}-\d{4}') THEN try_strptime(substr(replace(regexp_replace(fecha_ini_relaboral, '^\s+|\s+$', '', 'g'), '/', '-'), 1, 10), '%m-%d-%Y')::DATE END, CASE WHEN regexp_full_match(substr(replace(regexp_replace(fecha_ini_relaboral, '^\s+|\s+$', '', 'g'), '/', '-'), 1, 10), '\d{1,2}-\d{1,2}-\d{4}') THEN try_strptime(substr(replace(regexp_replace(fecha_ini_relaboral, '^\s+|\s+$', '', 'g'), '/', '-'), 1, 10), '%d-%m-%Y')::DATE END)), '%Y-%m-%d'), '') END AS k,
           coalesce(CASE WHEN regexp_full_match(substr(replace(regexp_replace(fecha_suscrpcion, '^\s+|\s+$', '', 'g'), '/', '-'), 1, 10), '\d{4}-\d{1,2}-\d{1,2}') THEN try_strptime(substr(replace(regexp_replace(fecha_suscrpcion, '^\s+|\s+$', '', 'g'), '/', '-'), 1, 10), '%Y-%m-%d')::DATE END, CASE WHEN regexp_full_match(substr(replace(regexp_replace(fecha_suscrpcion, '^\s+|\s+$', '', 'g'), '/', '-'), 1, 10), '\d{1,2}-\d{1,2}-\d{4}') THEN try_strptime(substr(replace(regexp_replace(fecha_suscrpcion, '^\s+|\s+$', '', 'g'), '/', '-'), 1, 10), '%m-%d-%Y')::DATE END, CASE WHEN regexp_full_match(substr(replace(regexp_replace(fecha_suscrpcion, '^\s+|\s+$', '', 'g'), '/', '-'), 1, 10), '\d{1,2}-\d{1,2}-\d{4}') THEN try_strptime(substr(replace(regexp_replace(fecha_suscrpcion, '^\s+|\s+$', '', 'g'), '/', '-'), 1, 10), '%d-%m-%Y')::DATE END) AS primary_date,
           coalesce(coalesce(CASE WHEN regexp_full_match(substr(replace(regexp_replace(fecha_suscrpcion, '^\s+|\s+$', '', 'g'), '/', '-'), 1, 10), '\d{4}-\d{1,2}-\d{1,2}') THEN try_strptime(substr(replace(regexp_replace(fecha_suscrpcion, '^\s+|\s+$', '', 'g'), '/', '-'), 1, 10), '%Y-%m-%d')::DATE END, CASE WHEN regexp_full_match(substr(replace(regexp_replace(fecha_suscrpcion, '^\s+|\s+$', '', 'g'), '/', '-'), 1, 10), '\d{1,2}-\d{1,2}-\d{4}') THEN try_strptime(substr(replace(regexp_replace(fecha_suscrpcion, '^\s+|\s+$', '', 'g'), '/', '-'), 1, 10), '%m-%d-%Y')::DATE END, CASE WHEN regexp_full_match(substr(replace(regexp_replace(fecha_suscrpcion, '^\s+|\s+$', '', 'g'), '/', '-'), 1, 10), '\d{1,2}-\d{1,2}-\d{4}') THEN try_strptime(substr(replace(regexp_replace(fecha_suscrpcion, '^\s+|\s+$', '', 'g'), '/', '-'), 1, 10), '%d-%m-%Y')::DATE END), coalesce(CASE WHEN regexp_full_match(substr(replace(regexp_replace(fecha_ini_relaboral, '^\s+|\s+$', '', 'g'), '/', '-'), 1, 10), '\d{4}-\d{1,2}-\d{1,2}') THEN try_strptime(substr(replace(regexp_replace(fecha_ini_relaboral, '^\s+|\s+$', '', 'g'), '/', '-'), 1, 10), '%Y-%m-%d')::DATE END, CASE WHEN regexp_full_match(substr(replace(regexp_replace(fecha_ini_relaboral, '^\s+|\s+$', '', 'g'), '/', '-'), 1, 10), '\d{1,2}-\d{1,2}-\d{4}') THEN try_strptime(substr(replace(regexp_replace(fecha_ini_relaboral, '^\s+|\s+$', '', 'g'), '/', '-'), 1, 10), '%m-%d-%Y')::DATE END, CASE WHEN regexp_full_match(substr(replace(regexp_replace(fecha_ini_relaboral, '^\s+|\s+$', '', 'g'), '/', '-'), 1, 10), '\d{1,2}-\d{1,2}-\d{4}') THEN try_strptime(substr(replace(regexp_replace(fecha_ini_relaboral, '^\s+|\s+$', '', 'g'), '/', '-'), 1, 10), '%d-%m-%Y')::DATE END)) AS key_date,
           fecha_suscrpcion AS primary_text
    FROM pa_enr
), pn_dec AS (
    SELECT c.* EXCLUDE (comuna, comuna_celebracion, faena_comuna, rem_periodo_pago, rem_forma_pago, grat_forma_pago, rem_afp, rem_anticipo, rem_salud, tipo_jornada, turnos, tipo_contrato, categoria_contrato, afecto_a),
           coalesce(d0.label, c.comuna) AS comuna,
           coalesce(d1.label, c.comuna_celebracion) AS comuna_celebracion,
           coalesce(d2.label, c.faena_comuna) AS faena_comuna,
           coalesce(d3.label, c.rem_periodo_pago) AS rem_periodo_pago,
           coalesce(d4.label, c.rem_forma_pago) AS rem_forma_pago,
           coalesce(d5.label, c.grat_forma_pago) AS grat_forma_pago,
           coalesce(d6.label, c.rem_afp) AS rem_afp,
           coalesce(d7.label, c.rem_anticipo) AS rem_anticipo,
           coalesce(d8.label, c.rem_salud) AS rem_salud,
           coalesce(d9.label, c.tipo_jornada) AS tipo_jornada,
           coalesce(d10.label, c.turnos) AS turnos,
           coalesce(d11.label, c.tipo_contrato) AS tipo_contrato,
           coalesce(d12.label, c.categoria_contrato) AS categoria_contrato,
           coalesce(d13.label, c.afecto_a) AS afecto_a
    FROM contracts c
    LEFT JOIN dict d0 ON d0.dictionary = 'comunas' AND d0.key = strip_accents(regexp_replace(c.comuna, '^\s+|\s+$', '', 'g'))
    LEFT JOIN dict d1 ON d1.dictionary = 'comunas' AND d1.key = strip_accents(regexp_replace(c.comuna_celebracion, '^\s+|\s+$', '', 'g'))
    LEFT JOIN dict d2 ON d2.dictionary = 'comunas' AND d2.key = strip_accents(regexp_replace(c.faena_comuna, '^\s+|\s+$', '', 'g'))
    LEFT JOIN dict d3 ON d3.dictionary = 'rem_periodo_pago' AND d3.key = strip_accents(regexp_replace(c.rem_periodo_pago, '^\s+|\s+$', '', 'g'))
    LEFT JOIN dict d4 ON d4.dictionary = 'rem_forma_pago' AND d4.key = strip_accents(regexp_replace(c.rem_forma_pago, '^\s+|\s+$', '', 'g'))
    LEFT JOIN dict d5 ON d5.dictionary = 'grat_forma_pago' AND d5.key = strip_accents(regexp_replace(c.grat_forma_pago, '^\s+|\s+$', '', 'g'))
    LEFT JOIN dict d6 ON d6.dictionary = 'rem_afp' AND d6.key = strip_accents(regexp_replace(c.rem_afp, '^\s+|\s+$', '', 'g'))
    LEFT JOIN dict d7 ON d7.dictionary = 'rem_anticipo' AND d7.key = strip_accents(regexp_replace(c.rem_anticipo, '^\s+|\s+$', '', 'g'))
    LEFT JOIN dict d8 ON d8.dictionary = 'rem_salud' AND d8.key = strip_accents(regexp_replace(c.rem_salud, '^\s+|\s+$', '', 'g'))
    LEFT JOIN dict d9 ON d9.dictionary = 'tipo_jornada' AND d9.key = strip_accents(regexp_replace(c.tipo_jornada, '^\s+|\s+$', '', 'g'))
    LEFT JOIN dict d10 ON d10.dictionary = 'turnos' AND d10.key = strip_accents(regexp_replace(c.turnos, '^\s+|\s+$', '', 'g'))
    LEFT JOIN dict d11 ON d11.dictionary = 'tipo_contrato' AND d11.key = strip_accents(regexp_replace(c.tipo_contrato, '^\s+|\s+$', '', 'g'))
    LEFT JOIN dict d12 ON d12.dictionary = 'categoria_contrato' AND d12.key = strip_accents(regexp_replace(c.categoria_contrato, '^\s+|\s+$', '', 'g'))
    LEFT JOIN dict d13 ON d13.dictionary = 'afecto_a' AND d13.key = strip_accents(regexp_replace(c.afecto_a, '^\s+|\s+$', '', 'g'))
    WHERE c.flujo = 'anexo'
), pn_enr AS (
    SELECT x.*, e.nombres AS m_nombres, e.ap_paterno || ' ' || e.ap_materno AS m_apellidos, e.sexo AS m_sexo,
           e.nacionalidad AS m_nacionalidad, e.fecha_nacimiento AS m_fecha_nacimiento, e.region1 AS m_faena_region
    FROM pn_dec x LEFT JOIN employees e ON e.rut_dv = x.rut_trabajador
), pn AS (
    SELECT 'Servicios Integrales Cordillera SpA' AS NOMBRE_EMPRESA,
           '76123456-7' AS RUT_EMPRESA,
           '12345678-5' AS RUT_REP_LEG,
           'representante@cordillera.example' AS MAIL_REP_LEG,
           '+56 2 2345 6789' AS FONO_REP_LEG,
           'Avenida Los Aromos 1234, Santiago' AS DOMICILIO_REP_LEG,
           comuna_celebracion AS COMUNA_CELEBRACION,
           fecha_suscrpcion AS FECHA_SUSCRPCION,
           rut_trabajador AS RUT_TRABAJADOR,
           dni_trabajador AS DNI_TRABAJADOR,
           m_fecha_nacimiento AS FECHA_NACIMIENTO,
           m_nombres AS NOMBRES,
           m_apellidos AS APELLIDOS,
           m_sexo AS SEXO,
           m_nacionalidad AS NACIONALIDAD,
           email AS EMAIL_TRABAJADOR,
           telefono AS TELEFONO,
           region AS REGION,
           comuna AS COMUNA,
           calle AS CALLE,
           numero AS NUMERO,
           dpto AS DPTO,
           'No' AS CAMBIO_DOMICILIO,
           CASE WHEN declaracion_discapacidad = '0' THEN 'No' WHEN declaracion_discapacidad = '1' THEN 'Si' ELSE declaracion_discapacidad END AS DECLARACION_DISCAPACIDAD,
           CASE WHEN declaracion_discapacidad = '1' THEN fecha_suscrpcion ELSE '' END AS NOTIFICACION_DISCAPACIDAD,
           CASE WHEN declaracion_invalidez = '0' THEN 'No' WHEN declaracion_invalidez = '1' THEN 'Si' ELSE declaracion_invalidez END AS DECLARACION_INVALIDEZ,
           CASE WHEN declaracion_invalidez = '1' THEN fecha_suscrpcion ELSE '' END AS NOTIFICACION_INVALIDEZ,
           cargo AS CARGO_TRABAJADORES,
           funciones AS FUNCIONES,
           CASE WHEN subcontratacion = '0' THEN 'No' WHEN subcontratacion = '1' THEN 'Si' ELSE subcontratacion END AS SUBCONTRATACION,
           rut_empresa_principal AS RUT_EMPRESA_PRINCIPAL,
           CASE WHEN est = '0' THEN 'No' WHEN est = '1' THEN 'Si' ELSE est END AS EST,
           rut_empresa_usuaria AS RUT_EMPRESA_USUARIA,
           m_faena_region AS FAENA_REGION,
           faena_comuna AS FAENA_COMUNA,
           faena_calle AS FAENA_CALLE,
           faena_numero AS FAENA_NUMERO,
           faena_dpto AS FAENA_DPTO,
           sueldo_base AS SUELDO_BASE,
           monto_imponible AS MONTO_IMPONIBLE,
           rem_periodo_pago AS REM_PERIODO_PAGO,
           rem_forma_pago AS REM_FORMA_PAGO,
           grat_forma_pago AS GRAT_FORMA_PAGO,
           tipo_jornada AS TIPO_JORNADA,
           nro_resolucion AS NRO_RESOLUCION,
           fecha_resolucion AS FECHA_RESOLUCION,
           turnos AS TURNOS,
           nro_dias_dist_jor AS DIAS_DIST_JOR,
           tipo_contrato AS TIPO_CONTRATO,
           fecha_ini_relaboral AS FECHA_INI_RELABORAL,
           fecha_fin_relaboral AS FECHA_FIN_RELABORAL,
           CASE WHEN rut_trabajador IS NOT NULL THEN regexp_replace(replace(rut_trabajador, '.', ''), '^\s+|\s+$', '', 'g') || '_' || coalesce(strftime(coalesce(CASE WHEN regexp_full_match(substr(replace(regexp_replace(fecha_suscrpcion, '^\s+|\s+$', '', 'g'), '/', '-'), 1, 10), '\d{4}-\d{1,2}-\d{1,2}') THEN try_strptime(substr(replace(regexp_replace(fecha_suscrpcion, '^\s+|\s+$', '', 'g'), '/', '-'), 1, 10), '%Y-%m-%d')::DATE END, CASE WHEN regexp_full_match(substr(replace(regexp_replace(fecha_suscrpcion, '^\s+|\s+$', '', 'g'), '/', '-'), 1, 10), '\d{1,2}-\d{1,2}-\d{4}') THEN try_strptime(substr(replace(regexp_replace(fecha_suscrpcion, '^\s+|\s+$', '', 'g'), '/', '-'), 1, 10), '%m-%d-%Y')::DATE END, CASE WHEN regexp_full_match(substr(replace(regexp_replace(fecha_suscrpcion, '^\s+|\s+$', '', 'g'), '/', '-'), 1, 10), '\d{1,2}-\d{1,2}-\d{4}') THEN try_strptime(substr(replace(regexp_replace(fecha_suscrpcion, '^\s+|\s+$', '', 'g'), '/', '-'), 1, 10), '%d-%m-%Y')::DATE END), '%Y-%m-%d'), '') END AS k,
           coalesce(CASE WHEN regexp_full_match(substr(replace(regexp_replace(fecha_suscrpcion, '^\s+|\s+$', '', 'g'), '/', '-'), 1, 10), '\d{4}-\d{1,2}-\d{1,2}') THEN try_strptime(substr(replace(regexp_replace(fecha_suscrpcion, '^\s+|\s+$', '', 'g'), '/', '-'), 1, 10), '%Y-%m-%d')::DATE END, CASE WHEN regexp_full_match(substr(replace(regexp_replace(fecha_suscrpcion, '^\s+|\s+$', '', 'g'), '/', '-'), 1, 10), '\d{1,2}-\d{1,2}-\d{4}') THEN try_strptime(substr(replace(regexp_replace(fecha_suscrpcion, '^\s+|\s+$', '', 'g'), '/', '-'), 1, 10), '%m-%d-%Y')::DATE END, CASE WHEN regexp_full_match(substr(replace(regexp_replace(fecha_suscrpcion, '^\s+|\s+$', '', 'g'), '/', '-'), 1, 10), '\d{1,2}-\d{1,2}-\d{4}') THEN try_strptime(substr(replace(regexp_replace(fecha_suscrpcion, '^\s+|\s+$', '', 'g'), '/', '-'), 1, 10), '%d-%m-%Y')::DATE END) AS primary_date,
           coalesce(CASE WHEN regexp_full_match(substr(replace(regexp_replace(fecha_suscrpcion, '^\s+|\s+$', '', 'g'), '/', '-'), 1, 10), '\d{4}-\d{1,2}-\d{1,2}') THEN try_strptime(substr(replace(regexp_replace(fecha_suscrpcion, '^\s+|\s+$', '', 'g'), '/', '-'), 1, 10), '%Y-%m-%d')::DATE END, CASE WHEN regexp_full_match(substr(replace(regexp_replace(fecha_suscrpcion, '^\s+|\s+$', '', 'g'), '/', '-'), 1, 10), '\d{1,2}-\d{1,2}-\d{4}') THEN try_strptime(substr(replace(regexp_replace(fecha_suscrpcion, '^\s+|\s+$', '', 'g'), '/', '-'), 1, 10), '%m-%d-%Y')::DATE END, CASE WHEN regexp_full_match(substr(replace(regexp_replace(fecha_suscrpcion, '^\s+|\s+$', '', 'g'), '/', '-'), 1, 10), '\d{1,2}-\d{1,2}-\d{4}') THEN try_strptime(substr(replace(regexp_replace(fecha_suscrpcion, '^\s+|\s+$', '', 'g'), '/', '-'), 1, 10), '%d-%m-%Y')::DATE END) AS key_date,
           fecha_suscrpcion AS primary_text
    FROM pn_enr
), pb AS (
    SELECT '76123456-7' AS rut_empresa, rut, fechaingreso, fechafiniquito AS fecharetiro,
           descripcion_causal AS causal, causal_finiquito AS comentario, descuento_afc,
           CASE WHEN rut IS NOT NULL THEN regexp_replace(replace(rut, '.', ''), '^\s+|\s+$', '', 'g') || '_' || coalesce(strftime(coalesce(CASE WHEN regexp_full_match(substr(replace(regexp_replace(fechafiniquito, '^\s+|\s+$', '', 'g'), '/', '-'), 1, 10), '\d{4}-\d{1,2}-\d{1,2}') THEN try_strptime(substr(replace(regexp_replace(fechafiniquito, '^\s+|\s+$', '', 'g'), '/', '-'), 1, 10), '%Y-%m-%d')::DATE END, CASE WHEN regexp_full_match(substr(replace(regexp_replace(fechafiniquito, '^\s+|\s+$', '', 'g'), '/', '-'), 1, 10), '\d{1,2}-\d{1,2}-\d{4}') THEN try_strptime(substr(replace(regexp_replace(fechafiniquito, '^\s+|\s+$', '', 'g'), '/', '-'), 1, 10), '%m-%d-%Y')::DATE END, CASE WHEN regexp_full_match(substr(replace(regexp_replace(fechafiniquito, '^\s+|\s+$', '', 'g'), '/', '-'), 1, 10), '\d{1,2}-\d{1,2}-\d{4}') THEN try_strptime(substr(replace(regexp_replace(fechafiniquito, '^\s+|\s+$', '', 'g'), '/', '-'), 1, 10), '%d-%m-%Y')::DATE END), '%Y-%m-%d'), '') END AS k,
           coalesce(CASE WHEN regexp_full_match(substr(replace(regexp_replace(fechafiniquito, '^\s+|\s+$', '', 'g'), '/', '-'), 1, 10), '\d{4}-\d{1,2}-\d{1,2}') THEN try_strptime(substr(replace(regexp_replace(fechafiniquito, '^\s+|\s+$', '', 'g'), '/', '-'), 1, 10), '%Y-%m-%d')::DATE END, CASE WHEN regexp_full_match(substr(replace(regexp_replace(fechafiniquito, '^\s+|\s+$', '', 'g'), '/', '-'), 1, 10), '\d{1,2}-\d{1,2}-\d{4}') THEN try_strptime(substr(replace(regexp_replace(fechafiniquito, '^\s+|\s+$', '', 'g'), '/', '-'), 1, 10), '%m-%d-%Y')::DATE END, CASE WHEN regexp_full_match(substr(replace(regexp_replace(fechafiniquito, '^\s+|\s+$', '', 'g'), '/', '-'), 1, 10), '\d{1,2}-\d{1,2}-\d{4}') THEN try_strptime(substr(replace(regexp_replace(fechafiniquito, '^\s+|\s+$', '', 'g'), '/', '-'), 1, 10), '%d-%m-%Y')::DATE END) AS primary_date,
           coalesce(CASE WHEN regexp_full_match(substr(replace(regexp_replace(fechafiniquito, '^\s+|\s+$', '', 'g'), '/', '-'), 1, 10), '\d{4}-\d{1,2}-\d{1,2}') THEN try_strptime(substr(replace(regexp_replace(fechafiniquito, '^\s+|\s+$', '', 'g'), '/', '-'), 1, 10), '%Y-%m-%d')::DATE END, CASE WHEN regexp_full_match(substr(replace(regexp_replace(fechafiniquito, '^\s+|\s+$', '', 'g'), '/', '-'), 1, 10), '\d{1,2}-\d{1,2}-\d{4}') THEN try_strptime(substr(replace(regexp_replace(fechafiniquito, '^\s+|\s+$', '', 'g'), '/', '-'), 1, 10), '%m-%d-%Y')::DATE END, CASE WHEN regexp_full_match(substr(replace(regexp_replace(fechafiniquito, '^\s+|\s+$', '', 'g'), '/', '-'), 1, 10), '\d{1,2}-\d{1,2}-\d{4}') THEN try_strptime(substr(replace(regexp_replace(fechafiniquito, '^\s+|\s+$', '', 'g'), '/', '-'), 1, 10), '%d-%m-%Y')::DATE END) AS key_date,
           fechafiniquito AS primary_text
    FROM terminations
),
allp AS (
    SELECT 'alta' AS flujo, k, primary_date, key_date FROM pa
    UNION ALL SELECT 'anexo', k, primary_date, key_date FROM pn
    UNION ALL SELECT 'baja', k, primary_date, key_date FROM pb
), marked AS (
    SELECT a.*, EXISTS (SELECT 1 FROM filed f WHERE f.flujo = a.flujo AND f.id = a.k) AS is_filed FROM allp a
)
SELECT m.flujo,
       (SELECT count(*) FROM filed f WHERE f.flujo = m.flujo) AS claves_exitosas,
       count(*) AS filas_antes,
       count(*) FILTER (WHERE primary_date IS NULL) AS fecha_principal_nula,
       count(*) FILTER (WHERE key_date IS NULL) AS fecha_final_nula,
       count(*) FILTER (WHERE is_filed) AS removidas,
       count(*) FILTER (WHERE NOT is_filed) AS filas_despues
FROM marked m GROUP BY m.flujo
