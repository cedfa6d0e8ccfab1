-- Documents owed to the portals for December 2025, with the state of their uploads.
WITH reports(tipo, report) AS (VALUES
    ('KIT PREVENCION DE RIESGOS', 'kpr'), ('Contrato', 'contrato'), ('Finiquito', 'finiquito'),
    ('Entrega de EPP', 'epp'), ('Certificado Curso', 'os10'), ('Certificado Antecedentes', 'antecedentes'),
    ('Cedula Identidad', 'cedula'), ('CARTAS DESPIDO', 'cdrv'), ('RENUNCIA VOLUNTARIA', 'cdrv'),
    ('Capacitacion Uso EPP', 'cuepp'), ('AnexoTraslado', 'anexotraslado')), docs AS (
    SELECT 'firma' AS kind, client, id_documento, rut, flog, CASE WHEN tipo_del_documento = 'AnexoPersonalizado' AND nombre_del_documento = 'KIT PREVENCION DE RIESGOS'
                THEN nombre_del_documento ELSE tipo_del_documento END AS tipo
    FROM signatures WHERE firma_del_colaborador = 'Firmado Colaborador'
    UNION ALL
    SELECT 'carpeta', client, id_documento, rut, flog, tipo_documento FROM folder
), failed AS (
    SELECT DISTINCT 'firma' AS kind, client FROM signatures WHERE flog IS NOT NULL AND (NOT regexp_full_match(flog, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') OR try_strptime(flog, '%Y-%m-%d %H:%M:%S') IS NULL)
    UNION ALL
    SELECT DISTINCT 'carpeta', client FROM folder WHERE flog IS NOT NULL AND (NOT regexp_full_match(flog, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') OR try_strptime(flog, '%Y-%m-%d %H:%M:%S') IS NULL)
), owed AS (
    SELECT DISTINCT d.client, p.report, d.id_documento, d.rut, r.Documentos_subcontrataley
    FROM docs d
    JOIN reports p ON p.tipo = d.tipo AND (d.kind = 'firma') = (p.report IN ('kpr', 'contrato'))
    LEFT JOIN requirements r ON r.documento_cr_carpeta2 = d.tipo
    ANTI JOIN failed f ON f.kind = d.kind AND f.client = d.client
    WHERE d.flog BETWEEN '2025-12-01 00:00:00' AND '2025-12-31 23:59:59'
)
SELECT o.client, o.report, o.id_documento, o.rut, o.Documentos_subcontrataley,
       count(u.upload_id) AS intentos, max(u.fecha_subida) AS ultima_subida,
       CASE WHEN bool_or(lower(regexp_replace(u.estado, '^\s+|\s+$', '', 'g')) IN ('exitoso', 'terminado', 'ok'))
            THEN 'cargado' WHEN count(u.upload_id) > 0 THEN 'fallido' ELSE 'pendiente' END AS situacion
FROM owed o LEFT JOIN portal_uploads u
  ON u.cliente = o.client AND u.endpoint = o.report AND u.requisito = o.Documentos_subcontrataley
 AND o.id_documento = CASE WHEN o.report IN ('kpr', 'contrato') THEN u.id_firma ELSE u.id_carpeta END
GROUP BY ALL
