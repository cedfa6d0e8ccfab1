-- Keys with successful rows in two or more distinct loads.
WITH m AS (
    SELECT flujo, replace(regexp_replace(coalesce(id, regexp_replace(rut, '^\s+|\s+$', '', 'g') || '_' || strftime(fecha_contrato, '%Y-%m-%d')), '^\s+|\s+$', '', 'g'), '.', '') AS clave, fecha_carga FROM filing_ledger WHERE (coalesce(lower(regexp_replace(estado, '^\s+|\s+$', '', 'g')) IN ('exitoso', 'terminado', 'ok'), false) OR coalesce(estado = 'Error' AND contains(detalle, 'Ya tienes una relación laboral vigente'), false))
)
SELECT flujo, clave, count(DISTINCT fecha_carga) AS cargas, min(fecha_carga) AS primera,
       max(fecha_carga) AS ultima
FROM m GROUP BY flujo, clave HAVING count(DISTINCT fecha_carga) >= 2
