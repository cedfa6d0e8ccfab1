-- Signed kits and contracts due by 1 February 2026 without a successful upload before they were due.
WITH firmados AS (
    SELECT DISTINCT client, id_documento, rut,
           CASE WHEN tipo_del_documento = 'AnexoPersonalizado' AND nombre_del_documento = 'KIT PREVENCION DE RIESGOS'
                THEN nombre_del_documento ELSE tipo_del_documento END AS tipo,
           CAST(date_trunc('month', try_strptime(flog, '%Y-%m-%d %H:%M:%S')) + INTERVAL 2 MONTH AS DATE) AS vence
    FROM signatures WHERE firma_del_colaborador = 'Firmado Colaborador'
      AND regexp_full_match(flog, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
), debidos AS (
    SELECT DISTINCT CASE tipo WHEN 'Contrato' THEN 'contrato' ELSE 'kpr' END AS report, client, id_documento, rut,
           r.Documentos_subcontrataley, vence
    FROM firmados LEFT JOIN requirements r ON r.documento_cr_carpeta2 = tipo
    WHERE tipo IN ('Contrato', 'KIT PREVENCION DE RIESGOS') AND vence <= DATE '2026-02-01'
)
SELECT * FROM debidos o WHERE NOT EXISTS (
    SELECT 1 FROM portal_uploads u
    WHERE u.cliente = o.client AND u.endpoint = o.report AND u.id_firma = o.id_documento
      AND u.requisito = o.Documentos_subcontrataley AND u.fecha_subida < o.vence
      AND lower(regexp_replace(u.estado, '^\s+|\s+$', '', 'g')) IN ('exitoso', 'terminado', 'ok'))
