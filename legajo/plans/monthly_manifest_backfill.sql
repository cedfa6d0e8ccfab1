-- Row counts per client, report and month of 2025 for the ten document reports, each month
-- built as its own monthly run; failed clients have a null count.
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
), sig AS (
    SELECT client,
           CASE WHEN tipo_del_documento = 'AnexoPersonalizado' AND nombre_del_documento = 'KIT PREVENCION DE RIESGOS'
                THEN nombre_del_documento ELSE tipo_del_documento END AS tipo,
           try_strptime(flog, '%Y-%m-%d %H:%M:%S') AS ts
    FROM signatures WHERE firma_del_colaborador = 'Firmado Colaborador' AND regexp_full_match(flog, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
), rows_ AS (
    SELECT s.client, CASE WHEN s.tipo = 'Contrato' THEN 'contrato' ELSE 'kpr' END AS report,
           CAST(date_trunc('month', s.ts) AS DATE) AS mes
    FROM sig s LEFT JOIN requirements r ON r.documento_cr_carpeta2 = s.tipo
    WHERE s.tipo IN ('KIT PREVENCION DE RIESGOS', 'Contrato')
      AND s.client NOT IN (SELECT client FROM failed WHERE src = 'signatures')
    UNION ALL
    SELECT f.client, CASE WHEN f.tipo_documento IN ('Finiquito') THEN 'finiquito' WHEN f.tipo_documento IN ('Entrega de EPP') THEN 'epp' WHEN f.tipo_documento IN ('Certificado Curso') THEN 'os10' WHEN f.tipo_documento IN ('Certificado Antecedentes') THEN 'antecedentes' WHEN f.tipo_documento IN ('Cedula Identidad') THEN 'cedula' WHEN f.tipo_documento IN ('CARTAS DESPIDO', 'RENUNCIA VOLUNTARIA') THEN 'cdrv' WHEN f.tipo_documento IN ('Capacitacion Uso EPP') THEN 'cuepp' WHEN f.tipo_documento IN ('AnexoTraslado') THEN 'anexotraslado' END AS report,
           CAST(date_trunc('month', try_strptime(f.flog, '%Y-%m-%d %H:%M:%S')) AS DATE) AS mes
    FROM folder f LEFT JOIN requirements r ON r.documento_cr_carpeta2 = f.tipo_documento
    WHERE regexp_full_match(f.flog, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') AND (CASE WHEN f.tipo_documento IN ('Finiquito') THEN 'finiquito' WHEN f.tipo_documento IN ('Entrega de EPP') THEN 'epp' WHEN f.tipo_documento IN ('Certificado Curso') THEN 'os10' WHEN f.tipo_documento IN ('Certificado Antecedentes') THEN 'antecedentes' WHEN f.tipo_documento IN ('Cedula Identidad') THEN 'cedula' WHEN f.tipo_documento IN ('CARTAS DESPIDO', 'RENUNCIA VOLUNTARIA') THEN 'cdrv' WHEN f.tipo_documento IN ('Capacitacion Uso EPP') THEN 'cuepp' WHEN f.tipo_documento IN ('AnexoTraslado') THEN 'anexotraslado' END) IS NOT NULL
      AND f.client NOT IN (SELECT client FROM failed WHERE src = 'folder')
), counts AS (
    SELECT client, report, mes, count(*) AS n FROM rows_
    WHERE mes BETWEEN DATE '2025-01-01' AND DATE '2025-12-01' GROUP BY ALL
), clients AS (
    SELECT client FROM signatures UNION SELECT client FROM folder
), reports(report, src) AS (VALUES ('kpr', 'signatures'), ('contrato', 'signatures'), ('finiquito', 'folder'), ('epp', 'folder'), ('os10', 'folder'), ('antecedentes', 'folder'), ('cedula', 'folder'), ('cdrv', 'folder'), ('cuepp', 'folder'), ('anexotraslado', 'folder')),
months AS (SELECT CAST(m AS DATE) AS mes FROM generate_series(DATE '2025-01-01', DATE '2025-12-01', INTERVAL 1 MONTH) t(m))
SELECT c.client, r.report, m.mes,
       CASE WHEN f.client IS NOT NULL THEN 'failed' ELSE 'ok' END AS status,
       CASE WHEN f.client IS NOT NULL THEN NULL ELSE coalesce(n.n, 0) END AS total_registros
FROM clients c CROSS JOIN reports r CROSS JOIN months m
LEFT JOIN failed f ON f.client = c.client AND f.src = r.src
LEFT JOIN counts n ON n.client = c.client AND n.report = r.report AND n.mes = m.mes
WHERE c.client IS NOT NULL
