-- Failed outcomes per kind, normalized status and stripped message: rows and distinct keys.
SELECT flujo, lower(regexp_replace(estado, '^\s+|\s+$', '', 'g')) AS estado, regexp_replace(detalle, '^\s+|\s+$', '', 'g') AS detalle, count(*) AS filas,
       count(DISTINCT replace(regexp_replace(coalesce(id, regexp_replace(rut, '^\s+|\s+$', '', 'g') || '_' || strftime(fecha_contrato, '%Y-%m-%d')), '^\s+|\s+$', '', 'g'), '.', '')) AS claves
FROM filing_ledger WHERE NOT (coalesce(lower(regexp_replace(estado, '^\s+|\s+$', '', 'g')) IN ('exitoso', 'terminado', 'ok'), false) OR coalesce(estado = 'Error' AND contains(detalle, 'Ya tienes una relación laboral vigente'), false))
GROUP BY ALL
