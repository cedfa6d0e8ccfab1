-- One payslip requirement row per distinct (client, business unit, site, cost centre),
-- with the business unit dropped afterwards, labelled with the Spanish name of December 2025.
WITH alias AS (
    SELECT client, code, min(label) AS label FROM code_lists
    WHERE dictionary = 'site_alias' GROUP BY client, code
), aliasing AS (
    SELECT DISTINCT client FROM code_lists WHERE dictionary = 'site_alias'
), sites AS (
    SELECT DISTINCT client, cliente, instalacion, cecos FROM attendance
)
SELECT s.client, s.instalacion, s.cecos, r.modulo, r.tablero, r.Documentos_subcontrataley,
       'Diciembre 2025' AS periodo,
       CASE WHEN ac.client IS NOT NULL THEN al.label ELSE s.instalacion END AS instalacion_subcontrataley
FROM sites s
LEFT JOIN requirements r ON r.tablero = 'Liquidaciones'
LEFT JOIN alias al ON al.client = s.client AND al.code = s.instalacion
LEFT JOIN aliasing ac ON ac.client = s.client
