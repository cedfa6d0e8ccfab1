-- December 2025 rows of the ten document manifests, read from the landed JSON answers.
WITH reports(tipo, report) AS (VALUES
    ('KIT PREVENCION DE RIESGOS', 'kpr'), ('Contrato', 'contrato'), ('Finiquito', 'finiquito'),
    ('Entrega de EPP', 'epp'), ('Certificado Curso', 'os10'), ('Certificado Antecedentes', 'antecedentes'),
    ('Cedula Identidad', 'cedula'), ('CARTAS DESPIDO', 'cdrv'), ('RENUNCIA VOLUNTARIA', 'cdrv'),
    ('Capacitacion Uso EPP', 'cuepp'), ('AnexoTraslado', 'anexotraslado')), readable AS (
    SELECT payload_id, client, report, landed_at,
           CASE WHEN json_type(payload) = 'OBJECT' THEN [CAST(payload AS JSON)]
                ELSE CAST(CAST(payload AS JSON) AS JSON[]) END AS docs
    FROM (SELECT * FROM landed_reports WHERE json_valid(payload))
    WHERE json_type(payload) IN ('OBJECT', 'ARRAY')
), docs AS (
    SELECT payload_id, client, report, landed_at, i AS orden, docs[i] AS doc
    FROM readable, unnest(generate_series(1, len(docs))) g(i)
    WHERE len([d FOR d IN docs IF json_type(d) <> 'OBJECT']) = 0
), fields AS (
    SELECT payload_id, orden, name, doc ->> ('/' || name) AS value,
           translate(replace(replace(lower(name), ' ', '_'), '-', '_'), 'áéíóúñ.%()°', 'aeioun') AS field
    FROM docs, unnest(json_keys(doc)) k(name)
), wide AS (
    SELECT payload_id, orden,
           max(value) FILTER (WHERE field = 'id_documento') AS id_documento,
           max(value) FILTER (WHERE field = 'rut') AS rut, max(value) FILTER (WHERE field = 'flog') AS flog,
           max(value) FILTER (WHERE field = 'nombre_del_documento') AS nombre_del_documento,
           max(value) FILTER (WHERE field = 'tipo_del_documento') AS tipo_del_documento,
           max(value) FILTER (WHERE field = 'firma_del_colaborador') AS firma,
           max(value) FILTER (WHERE field = 'nombre_documento') AS nombre_documento,
           max(value) FILTER (WHERE field = 'tipo_documento') AS tipo_documento
    FROM fields GROUP BY ALL
), versions AS (
    SELECT d.client, d.report AS kind, d.landed_at, d.payload_id, d.orden, w.id_documento, w.rut, w.flog,
           CASE WHEN d.report = 'firmas' THEN nombre_del_documento ELSE nombre_documento END AS nombre,
           CASE WHEN d.report <> 'firmas' THEN tipo_documento
                WHEN tipo_del_documento = 'AnexoPersonalizado' AND nombre_del_documento = 'KIT PREVENCION DE RIESGOS'
                THEN nombre_del_documento ELSE tipo_del_documento END AS tipo,
           d.report <> 'firmas' OR coalesce(w.firma = 'Firmado Colaborador', false) AS firmado
    FROM docs d LEFT JOIN wide w USING (payload_id, orden)
), ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY client, kind, coalesce(id_documento, payload_id || '/' || orden)
        ORDER BY landed_at DESC, payload_id DESC, orden DESC) AS newest
    FROM versions
), failed AS (
    SELECT DISTINCT client, kind FROM ranked WHERE newest = 1 AND flog IS NOT NULL AND (NOT regexp_full_match(flog, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') OR try_strptime(flog, '%Y-%m-%d %H:%M:%S') IS NULL)
), taken AS (
    SELECT v.*, p.report, try_strptime(v.flog, '%Y-%m-%d %H:%M:%S') AS ts,
           CAST(date_trunc('month', try_strptime(v.flog, '%Y-%m-%d %H:%M:%S')) AS DATE) AS mes
    FROM (SELECT * FROM ranked WHERE firmado AND flog IS NOT NULL AND NOT (flog IS NOT NULL AND (NOT regexp_full_match(flog, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') OR try_strptime(flog, '%Y-%m-%d %H:%M:%S') IS NULL))) v
    JOIN reports p ON p.tipo = v.tipo AND (v.kind = 'firmas') = (p.report IN ('kpr', 'contrato'))
)
SELECT v.report, v.client, v.rut, r.modulo, r.tablero, r.documento_cr_carpeta, v.tipo AS tipo_documento,
       v.nombre AS nombre_documento, r.Documentos_subcontrataley, v.ts AS flog
FROM taken v LEFT JOIN requirements r ON r.documento_cr_carpeta2 = v.tipo
ANTI JOIN failed f ON f.client = v.client AND f.kind = v.kind
WHERE v.newest = 1 AND v.mes = DATE '2025-12-01'
