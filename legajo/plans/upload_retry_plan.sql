-- Documents and requirements whose portal uploads all failed, with their latest message.
SELECT cliente, endpoint, CASE WHEN endpoint IN ('kpr', 'contrato') THEN id_firma ELSE id_carpeta END AS id_documento,
       requisito, count(*) AS intentos, max(fecha_subida) AS ultima_subida,
       last(detalle ORDER BY fecha_subida, upload_id) AS detalle
FROM portal_uploads
WHERE CASE WHEN endpoint IN ('kpr', 'contrato') THEN id_firma ELSE id_carpeta END IS NOT NULL
GROUP BY ALL
HAVING NOT bool_or(lower(regexp_replace(estado, '^\s+|\s+$', '', 'g')) IN ('exitoso', 'terminado', 'ok'))
