-- Every bank transfer file tagged with the transfer requirement and the portal's site name.
WITH alias AS (
    SELECT client, code, min(label) AS label FROM code_lists
    WHERE dictionary = 'site_alias' GROUP BY client, code
), aliasing AS (
    SELECT DISTINCT client FROM code_lists WHERE dictionary = 'site_alias'
)
SELECT t.client, t.instalacion, t.codcecoscr, r.modulo, r.tablero, 'TRANSFERENCIA' AS tipo_documento,
       t.nombre_archivo, r.Documentos_subcontrataley, t.flog,
       CASE WHEN ac.client IS NOT NULL THEN al.label ELSE t.instalacion END AS instalacion_subcontrataley
FROM transfers t
LEFT JOIN requirements r ON r.documento_cr_carpeta = 'TRANSFERENCIA'
LEFT JOIN alias al ON al.client = t.client AND al.code = t.instalacion
LEFT JOIN aliasing ac ON ac.client = t.client
