-- Terminations of workers none of whose successful hire keys, cut before the last '_',
-- equals the normalized RUT.
WITH hires AS (
    SELECT DISTINCT regexp_extract(id, '^(.*)_[^_]*$', 1) AS w FROM (SELECT DISTINCT flujo, replace(regexp_replace(coalesce(id, regexp_replace(rut, '^\s+|\s+$', '', 'g') || '_' || strftime(fecha_contrato, '%Y-%m-%d')), '^\s+|\s+$', '', 'g'), '.', '') AS id FROM filing_ledger WHERE (coalesce(lower(regexp_replace(estado, '^\s+|\s+$', '', 'g')) IN ('exitoso', 'terminado', 'ok'), false) OR coalesce(estado = 'Error' AND contains(detalle, 'Ya tienes una relación laboral vigente'), false)) AND replace(regexp_replace(coalesce(id, regexp_replace(rut, '^\s+|\s+$', '', 'g') || '_' || strftime(fecha_contrato, '%Y-%m-%d')), '^\s+|\s+$', '', 'g'), '.', '') IS NOT NULL) k
    WHERE flujo = 'alta' AND contains(id, '_')
)
SELECT rut, regexp_replace(replace(rut, '.', ''), '^\s+|\s+$', '', 'g') AS rut_normalizado, fechafiniquito AS fecharetiro
FROM terminations t
WHERE rut IS NOT NULL AND NOT EXISTS (SELECT 1 FROM hires h WHERE h.w = regexp_replace(replace(t.rut, '.', ''), '^\s+|\s+$', '', 'g'))
