-- One status row per client and report of the December 2025 run: failed when the report's
-- source holds a malformed timestamp for the client, else ok with the report's row count.
WITH failed AS (
    SELECT client, 'signatures' AS src FROM (SELECT DISTINCT client FROM signatures
    WHERE flog IS NOT NULL
      AND (NOT regexp_full_match(flog, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
           OR try_strptime(flog, '%Y-%m-%d %H:%M:%S') IS NULL)) a
    UNION ALL
    SELECT client, 'folder' FROM (SELECT DISTINCT client FROM folder
    WHERE flog IS NOT NULL
      AND (NOT regexp_full_match(flog, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
           OR try_strptime(flog, '%Y-%m-%d %H:%M:%S') IS NULL)) b
), clients AS (
    SELECT client FROM signatures UNION SELECT client FROM folder
    UNION SELECT client FROM attendance UNION SELECT client FROM transfers
), reports(report, src) AS (VALUES ('kpr', 'signatures'), ('contrato', 'signatures'), ('finiquito', 'folder'), ('epp', 'folder'), ('os10', 'folder'), ('antecedentes', 'folder'), ('cedula', 'folder'), ('cdrv', 'folder'), ('cuepp', 'folder'), ('anexotraslado', 'folder'), ('asistencia', NULL), ('liquidaciones', NULL), ('transferencias', NULL)),
counts AS (
    SELECT client, 'kpr' AS report, count(*) AS n FROM (
WITH failed AS (
    SELECT DISTINCT client FROM signatures
    WHERE flog IS NOT NULL
      AND (NOT regexp_full_match(flog, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
           OR try_strptime(flog, '%Y-%m-%d %H:%M:%S') IS NULL)
), s AS (
    SELECT client, rut, nombre_del_documento,
           CASE WHEN tipo_del_documento = 'AnexoPersonalizado'
                 AND nombre_del_documento = 'KIT PREVENCION DE RIESGOS'
                THEN nombre_del_documento ELSE tipo_del_documento END AS tipo_del_documento,
           try_strptime(flog, '%Y-%m-%d %H:%M:%S') AS flog
    FROM signatures
    WHERE firma_del_colaborador = 'Firmado Colaborador'
      AND regexp_full_match(flog, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
)
SELECT s.client, s.rut, r.modulo, r.tablero, r.documento_cr_carpeta, s.tipo_del_documento,
       s.nombre_del_documento, r.Documentos_subcontrataley, s.flog
FROM s LEFT JOIN requirements r ON r.documento_cr_carpeta2 = s.tipo_del_documento
WHERE s.tipo_del_documento = 'KIT PREVENCION DE RIESGOS'
  AND s.flog BETWEEN TIMESTAMP '2025-12-01 00:00:00' AND TIMESTAMP '2025-12-31 23:59:59'
  AND NOT EXISTS (SELECT 1 FROM failed f WHERE f.client = s.client)
    ) q_kpr GROUP BY client
    UNION ALL
    SELECT client, 'contrato' AS report, count(*) AS n FROM (
WITH failed AS (
    SELECT DISTINCT client FROM signatures
    WHERE flog IS NOT NULL
      AND (NOT regexp_full_match(flog, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
           OR try_strptime(flog, '%Y-%m-%d %H:%M:%S') IS NULL)
), s AS (
    SELECT client, rut, nombre_del_documento,
           CASE WHEN tipo_del_documento = 'AnexoPersonalizado'
                 AND nombre_del_documento = 'KIT PREVENCION DE RIESGOS'
                THEN nombre_del_documento ELSE tipo_del_documento END AS tipo_del_documento,
           try_strptime(flog, '%Y-%m-%d %H:%M:%S') AS flog
    FROM signatures
    WHERE firma_del_colaborador = 'Firmado Colaborador'
      AND regexp_full_match(flog, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
)
SELECT s.client, s.rut, r.modulo, r.tablero, r.documento_cr_carpeta, s.tipo_del_documento,
       s.nombre_del_documento, r.Documentos_subcontrataley, s.flog
FROM s LEFT JOIN requirements r ON r.documento_cr_carpeta2 = s.tipo_del_documento
WHERE s.tipo_del_documento = 'Contrato'
  AND s.flog BETWEEN TIMESTAMP '2025-12-01 00:00:00' AND TIMESTAMP '2025-12-31 23:59:59'
  AND NOT EXISTS (SELECT 1 FROM failed f WHERE f.client = s.client)
    ) q_contrato GROUP BY client
    UNION ALL
    SELECT client, 'finiquito' AS report, count(*) AS n FROM (
WITH failed AS (
    SELECT DISTINCT client FROM folder
    WHERE flog IS NOT NULL
      AND (NOT regexp_full_match(flog, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
           OR try_strptime(flog, '%Y-%m-%d %H:%M:%S') IS NULL)
), f AS (
    SELECT client, rut, tipo_documento, nombre_documento,
           try_strptime(flog, '%Y-%m-%d %H:%M:%S') AS flog
    FROM folder
    WHERE tipo_documento IN ('Finiquito')
      AND regexp_full_match(flog, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
)
SELECT f.client, f.rut, r.modulo, r.tablero, r.documento_cr_carpeta, f.tipo_documento,
       f.nombre_documento, r.Documentos_subcontrataley, f.flog
FROM f LEFT JOIN requirements r ON r.documento_cr_carpeta2 = f.tipo_documento
WHERE f.flog BETWEEN TIMESTAMP '2025-12-01 00:00:00' AND TIMESTAMP '2025-12-31 23:59:59'
  AND NOT EXISTS (SELECT 1 FROM failed x WHERE x.client = f.client)
    ) q_finiquito GROUP BY client
    UNION ALL
    SELECT client, 'epp' AS report, count(*) AS n FROM (
WITH failed AS (
    SELECT DISTINCT client FROM folder
    WHERE flog IS NOT NULL
      AND (NOT regexp_full_match(flog, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
           OR try_strptime(flog, '%Y-%m-%d %H:%M:%S') IS NULL)
), f AS (
    SELECT client, rut, tipo_documento, nombre_documento,
           try_strptime(flog, '%Y-%m-%d %H:%M:%S') AS flog
    FROM folder
    WHERE tipo_documento IN ('Entrega de EPP')
      AND regexp_full_match(flog, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
)
SELECT f.client, f.rut, r.modulo, r.tablero, r.documento_cr_carpeta, f.tipo_documento,
       f.nombre_documento, r.Documentos_subcontrataley, f.flog
FROM f LEFT JOIN requirements r ON r.documento_cr_carpeta2 = f.tipo_documento
WHERE f.flog BETWEEN TIMESTAMP '2025-12-01 00:00:00' AND TIMESTAMP '2025-12-31 23:59:59'
  AND NOT EXISTS (SELECT 1 FROM failed x WHERE x.client = f.client)
    ) q_epp GROUP BY client
    UNION ALL
    SELECT client, 'os10' AS report, count(*) AS n FROM (
WITH failed AS (
    SELECT DISTINCT client FROM folder
    WHERE flog IS NOT NULL
      AND (NOT regexp_full_match(flog, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
           OR try_strptime(flog, '%Y-%m-%d %H:%M:%S') IS NULL)
), f AS (
    SELECT client, rut, tipo_documento, nombre_documento,
           try_strptime(flog, '%Y-%m-%d %H:%M:%S') AS flog
    FROM folder
    WHERE tipo_documento IN ('Certificado Curso')
      AND regexp_full_match(flog, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
)
SELECT f.client, f.rut, r.modulo, r.tablero, r.documento_cr_carpeta, f.tipo_documento,
       f.nombre_documento, r.Documentos_subcontrataley, f.flog
FROM f LEFT JOIN requirements r ON r.documento_cr_carpeta2 = f.tipo_documento
WHERE f.flog BETWEEN TIMESTAMP '2025-12-01 00:00:00' AND TIMESTAMP '2025-12-31 23:59:59'
  AND NOT EXISTS (SELECT 1 FROM failed x WHERE x.client = f.client)
    ) q_os10 GROUP BY client
    UNION ALL
    SELECT client, 'antecedentes' AS report, count(*) AS n FROM (
WITH failed AS (
    SELECT DISTINCT client FROM folder
    WHERE flog IS NOT NULL
      AND (NOT regexp_full_match(flog, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
           OR try_strptime(flog, '%Y-%m-%d %H:%M:%S') IS NULL)
), f AS (
    SELECT client, rut, tipo_documento, nombre_documento,
           try_strptime(flog, '%Y-%m-%d %H:%M:%S') AS flog
    FROM folder
    WHERE tipo_documento IN ('Certificado Antecedentes')
      AND regexp_full_match(flog, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
)
SELECT f.client, f.rut, r.modulo, r.tablero, r.documento_cr_carpeta, f.tipo_documento,
       f.nombre_documento, r.Documentos_subcontrataley, f.flog
FROM f LEFT JOIN requirements r ON r.documento_cr_carpeta2 = f.tipo_documento
WHERE f.flog BETWEEN TIMESTAMP '2025-12-01 00:00:00' AND TIMESTAMP '2025-12-31 23:59:59'
  AND NOT EXISTS (SELECT 1 FROM failed x WHERE x.client = f.client)
    ) q_antecedentes GROUP BY client
    UNION ALL
    SELECT client, 'cedula' AS report, count(*) AS n FROM (
WITH failed AS (
    SELECT DISTINCT client FROM folder
    WHERE flog IS NOT NULL
      AND (NOT regexp_full_match(flog, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
           OR try_strptime(flog, '%Y-%m-%d %H:%M:%S') IS NULL)
), f AS (
    SELECT client, rut, tipo_documento, nombre_documento,
           try_strptime(flog, '%Y-%m-%d %H:%M:%S') AS flog
    FROM folder
    WHERE tipo_documento IN ('Cedula Identidad')
      AND regexp_full_match(flog, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
)
SELECT f.client, f.rut, r.modulo, r.tablero, r.documento_cr_carpeta, f.tipo_documento,
       f.nombre_documento, r.Documentos_subcontrataley, f.flog
FROM f LEFT JOIN requirements r ON r.documento_cr_carpeta2 = f.tipo_documento
WHERE f.flog BETWEEN TIMESTAMP '2025-12-01 00:00:00' AND TIMESTAMP '2025-12-31 23:59:59'
  AND NOT EXISTS (SELECT 1 FROM failed x WHERE x.client = f.client)
    ) q_cedula GROUP BY client
    UNION ALL
    SELECT client, 'cdrv' AS report, count(*) AS n FROM (
WITH failed AS (
    SELECT DISTINCT client FROM folder
    WHERE flog IS NOT NULL
      AND (NOT regexp_full_match(flog, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
           OR try_strptime(flog, '%Y-%m-%d %H:%M:%S') IS NULL)
), f AS (
    SELECT client, rut, tipo_documento, nombre_documento,
           try_strptime(flog, '%Y-%m-%d %H:%M:%S') AS flog
    FROM folder
    WHERE tipo_documento IN ('CARTAS DESPIDO', 'RENUNCIA VOLUNTARIA')
      AND regexp_full_match(flog, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
)
SELECT f.client, f.rut, r.modulo, r.tablero, r.documento_cr_carpeta, f.tipo_documento,
       f.nombre_documento, r.Documentos_subcontrataley, f.flog
FROM f LEFT JOIN requirements r ON r.documento_cr_carpeta2 = f.tipo_documento
WHERE f.flog BETWEEN TIMESTAMP '2025-12-01 00:00:00' AND TIMESTAMP '2025-12-31 23:59:59'
  AND NOT EXISTS (SELECT 1 FROM failed x WHERE x.client = f.client)
    ) q_cdrv GROUP BY client
    UNION ALL
    SELECT client, 'cuepp' AS report, count(*) AS n FROM (
WITH failed AS (
    SELECT DISTINCT client FROM folder
    WHERE flog IS NOT NULL
      AND (NOT regexp_full_match(flog, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
           OR try_strptime(flog, '%Y-%m-%d %H:%M:%S') IS NULL)
), f AS (
    SELECT client, rut, tipo_documento, nombre_documento,
           try_strptime(flog, '%Y-%m-%d %H:%M:%S') AS flog
    FROM folder
    WHERE tipo_documento IN ('Capacitacion Uso EPP')
      AND regexp_full_match(flog, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
)
SELECT f.client, f.rut, r.modulo, r.tablero, r.documento_cr_carpeta, f.tipo_documento,
       f.nombre_documento, r.Documentos_subcontrataley, f.flog
FROM f LEFT JOIN requirements r ON r.documento_cr_carpeta2 = f.tipo_documento
WHERE f.flog BETWEEN TIMESTAMP '2025-12-01 00:00:00' AND TIMESTAMP '2025-12-31 23:59:59'
  AND NOT EXISTS (SELECT 1 FROM failed x WHERE x.client = f.client)
    ) q_cuepp GROUP BY client
    UNION ALL
    SELECT client, 'anexotraslado' AS report, count(*) AS n FROM (
WITH failed AS (
    SELECT DISTINCT client FROM folder
    WHERE flog IS NOT NULL
      AND (NOT regexp_full_match(flog, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
           OR try_strptime(flog, '%Y-%m-%d %H:%M:%S') IS NULL)
), f AS (
    SELECT client, rut, tipo_documento, nombre_documento,
           try_strptime(flog, '%Y-%m-%d %H:%M:%S') AS flog
    FROM folder
    WHERE tipo_documento IN ('AnexoTraslado')
      AND regexp_full_match(flog, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
)
SELECT f.client, f.rut, r.modulo, r.tablero, r.documento_cr_carpeta, f.tipo_documento,
       f.nombre_documento, r.Documentos_subcontrataley, f.flog
FROM f LEFT JOIN requirements r ON r.documento_cr_carpeta2 = f.tipo_documento
WHERE f.flog BETWEEN TIMESTAMP '2025-12-01 00:00:00' AND TIMESTAMP '2025-12-31 23:59:59'
  AND NOT EXISTS (SELECT 1 FROM failed x WHERE x.client = f.client)
    ) q_anexotraslado GROUP BY client
    UNION ALL
    SELECT client, 'asistencia' AS report, count(*) AS n FROM (
WITH alias AS (
    SELECT client, code, min(label) AS label FROM code_lists
    WHERE dictionary = 'site_alias' GROUP BY client, code
), aliasing AS (
    SELECT DISTINCT client FROM code_lists WHERE dictionary = 'site_alias'
)
SELECT a.client, a.rut, a.cliente, a.instalacion, a.cecos, 'Asistencia' AS tipo_documento,
       r.Documentos_subcontrataley, r.modulo, r.tablero, r.documento_cr_carpeta,
       '01-12-2025' AS Desde, '31-12-2025' AS Hasta,
       CASE WHEN ac.client IS NOT NULL THEN al.label ELSE a.instalacion END AS instalacion_subcontrataley
FROM attendance a
LEFT JOIN requirements r ON r.documento_cr_carpeta = 'Asistencia'
LEFT JOIN alias al ON al.client = a.client AND al.code = a.instalacion
LEFT JOIN aliasing ac ON ac.client = a.client
WHERE a.faceid_enrolado = 'SI'
    ) q_asistencia GROUP BY client
    UNION ALL
    SELECT client, 'liquidaciones' AS report, count(*) AS n FROM (
WITH alias AS (
    SELECT client, code, min(label) AS label FROM code_lists
    WHERE dictionary = 'site_alias' GROUP BY client, code
), aliasing AS (
    SELECT DISTINCT client FROM code_lists WHERE dictionary = 'site_alias'
), sites AS (
    SELECT DISTINCT client, cliente, instalacion, cecos FROM attendance
)
SELECT s.client, s.instalacion, s.cecos, r.modulo, r.tablero, r.Documentos_subcontrataley,
       'Diciembre 2025' AS periodo,
       CASE WHEN ac.client IS NOT NULL THEN al.label ELSE s.instalacion END AS instalacion_subcontrataley
FROM sites s
LEFT JOIN requirements r ON r.tablero = 'Liquidaciones'
LEFT JOIN alias al ON al.client = s.client AND al.code = s.instalacion
LEFT JOIN aliasing ac ON ac.client = s.client
    ) q_liquidaciones GROUP BY client
    UNION ALL
    SELECT client, 'transferencias' AS report, count(*) AS n FROM (
WITH alias AS (
    SELECT client, code, min(label) AS label FROM code_lists
    WHERE dictionary = 'site_alias' GROUP BY client, code
), aliasing AS (
    SELECT DISTINCT client FROM code_lists WHERE dictionary = 'site_alias'
)
SELECT t.client, t.instalacion, t.codcecoscr, r.modulo, r.tablero, 'TRANSFERENCIA' AS tipo_documento,
       t.nombre_archivo, r.Documentos_subcontrataley, t.flog,
       CASE WHEN ac.client IS NOT NULL THEN al.label ELSE t.instalacion END AS instalacion_subcontrataley
FROM transfers t
LEFT JOIN requirements r ON r.documento_cr_carpeta = 'TRANSFERENCIA'
LEFT JOIN alias al ON al.client = t.client AND al.code = t.instalacion
LEFT JOIN aliasing ac ON ac.client = t.client
    ) q_transferencias GROUP BY client
)
SELECT c.client, r.report,
       CASE WHEN f.client IS NOT NULL THEN 'failed' ELSE 'ok' END AS status,
       CASE WHEN f.client IS NOT NULL THEN NULL ELSE coalesce(n.n, 0) END AS total_registros,
       TIMESTAMP '2025-12-01 00:00:00' AS desde, TIMESTAMP '2025-12-31 23:59:59' AS hasta
FROM clients c CROSS JOIN reports r
LEFT JOIN failed f ON f.client = c.client AND f.src = r.src
LEFT JOIN counts n ON n.client = c.client AND n.report = r.report
WHERE c.client IS NOT NULL
