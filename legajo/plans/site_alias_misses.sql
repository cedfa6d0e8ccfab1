-- Sites of aliasing clients (attendance and transfers) that match no alias code exactly.
WITH sites AS (
    SELECT client, instalacion FROM attendance
    UNION ALL
    SELECT client, instalacion FROM transfers
)
SELECT s.client, s.instalacion, count(*) AS filas
FROM sites s
WHERE s.instalacion IS NOT NULL
  AND s.client IN (SELECT client FROM code_lists WHERE dictionary = 'site_alias')
  AND NOT EXISTS (SELECT 1 FROM code_lists c
                  WHERE c.dictionary = 'site_alias' AND c.client = s.client
                    AND c.code = s.instalacion)
GROUP BY s.client, s.instalacion
