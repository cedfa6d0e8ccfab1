-- Attempts, successes and latest-attempt success per filing kind and key.
WITH m AS (
    SELECT flujo, replace(regexp_replace(coalesce(id, regexp_replace(rut, '^\s+|\s+$', '', 'g') || '_' || strftime(fecha_contrato, '%Y-%m-%d')), '^\s+|\s+$', '', 'g'), '.', '') AS clave, fecha_carga, (coalesce(lower(regexp_replace(estado, '^\s+|\s+$', '', 'g')) IN ('exitoso', 'terminado', 'ok'), false) OR coalesce(estado = 'Error' AND contains(detalle, 'Ya tienes una relación laboral vigente'), false)) AS ok FROM filing_ledger
), last AS (
    SELECT flujo, clave, max(fecha_carga) AS ultima_carga FROM m GROUP BY flujo, clave
)
SELECT m.flujo, m.clave, count(*) AS intentos, count(*) FILTER (WHERE ok) AS exitos,
       count(*) FILTER (WHERE ok) > 0 AS exitoso,
       bool_or(ok AND m.fecha_carga = l.ultima_carga) AS ultimo_exitoso,
       l.ultima_carga
FROM m JOIN last l ON l.flujo = m.flujo AND l.clave IS NOT DISTINCT FROM m.clave
GROUP BY m.flujo, m.clave, l.ultima_carga
