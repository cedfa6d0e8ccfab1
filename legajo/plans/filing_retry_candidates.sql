-- Keys without any success whose latest load holds only failures that pass by themselves.
WITH m AS (
    SELECT flujo, fecha_carga, detalle,
           replace(regexp_replace(coalesce(id, regexp_replace(rut, '^\s+|\s+$', '', 'g') || '_' || strftime(fecha_contrato, '%Y-%m-%d')), '^\s+|\s+$', '', 'g'), '.', '') AS clave,
           coalesce(lower(regexp_replace(estado, '^\s+|\s+$', '', 'g')) IN ('exitoso', 'terminado', 'ok'), false)
           OR coalesce(estado = 'Error' AND contains(detalle, 'Ya tienes una relación laboral vigente'), false) AS ok,
           regexp_matches(strip_accents(lower(detalle)), 'sesion expirada|tiempo de espera agotado') AS pasajero
    FROM filing_ledger
), k AS (
    SELECT flujo, clave, count(*) AS intentos, max(fecha_carga) AS ultima_carga, bool_or(ok) AS exitoso
    FROM m GROUP BY ALL
)
SELECT k.flujo, k.clave, k.intentos, k.ultima_carga, max(m.detalle) AS detalle
FROM k JOIN m ON m.flujo = k.flujo AND m.clave = k.clave AND m.fecha_carga = k.ultima_carga
WHERE NOT k.exitoso
GROUP BY ALL HAVING bool_and(m.pasajero)
