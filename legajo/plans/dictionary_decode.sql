-- Municipality codes decoded: folded with keep, folded with none, exact with keep.
WITH dict AS (
    SELECT dictionary, key, label FROM (
        SELECT dictionary, strip_accents(regexp_replace(code, '^\s+|\s+$', '', 'g')) AS key, label,
               row_number() OVER (PARTITION BY dictionary, strip_accents(regexp_replace(code, '^\s+|\s+$', '', 'g'))
                                  ORDER BY (code = strip_accents(regexp_replace(code, '^\s+|\s+$', '', 'g'))) DESC, code DESC) AS rn
        FROM code_lists) WHERE rn = 1
), exact AS (
    SELECT code, max(label) AS label FROM code_lists WHERE dictionary = 'comunas' GROUP BY code
)
SELECT c.rut_trabajador, c.comuna,
       coalesce(d.label, c.comuna) AS decoded_keep,
       d.label AS decoded_none,
       coalesce(e.label, c.comuna) AS decoded_exact
FROM contracts c
LEFT JOIN dict d ON d.dictionary = 'comunas' AND d.key = strip_accents(regexp_replace(c.comuna, '^\s+|\s+$', '', 'g'))
LEFT JOIN exact e ON e.code = c.comuna
