-- Raw coded values that fold to no code of their dictionary, with row counts.
WITH dict AS (
    SELECT dictionary, key, label FROM (
        SELECT dictionary, strip_accents(regexp_replace(code, '^\s+|\s+$', '', 'g')) AS key, label,
               row_number() OVER (PARTITION BY dictionary, strip_accents(regexp_replace(code, '^\s+|\s+$', '', 'g'))
                                  ORDER BY (code = strip_accents(regexp_replace(code, '^\s+|\s+$', '', 'g'))) DESC, code DESC) AS rn
        FROM code_lists) WHERE rn = 1
), v AS (
    SELECT 'comuna' AS columna, 'comunas' AS dictionary, comuna AS valor FROM contracts
    UNION ALL SELECT 'comuna_celebracion' AS columna, 'comunas' AS dictionary, comuna_celebracion AS valor FROM contracts
    UNION ALL SELECT 'faena_comuna' AS columna, 'comunas' AS dictionary, faena_comuna AS valor FROM contracts
    UNION ALL SELECT 'rem_periodo_pago' AS columna, 'rem_periodo_pago' AS dictionary, rem_periodo_pago AS valor FROM contracts
    UNION ALL SELECT 'rem_forma_pago' AS columna, 'rem_forma_pago' AS dictionary, rem_forma_pago AS valor FROM contracts
    UNION ALL SELECT 'grat_forma_pago' AS columna, 'grat_forma_pago' AS dictionary, grat_forma_pago AS valor FROM contracts
    UNION ALL SELECT 'rem_afp' AS columna, 'rem_afp' AS dictionary, rem_afp AS valor FROM contracts
    UNION ALL SELECT 'rem_anticipo' AS columna, 'rem_anticipo' AS dictionary, rem_anticipo AS valor FROM contracts
    UNION ALL SELECT 'rem_salud' AS columna, 'rem_salud' AS dictionary, rem_salud AS valor FROM contracts
    UNION ALL SELECT 'tipo_jornada' AS columna, 'tipo_jornada' AS dictionary, tipo_jornada AS valor FROM contracts
    UNION ALL SELECT 'turnos' AS columna, 'turnos' AS dictionary, turnos AS valor FROM contracts
    UNION ALL SELECT 'tipo_contrato' AS columna, 'tipo_contrato' AS dictionary, tipo_contrato AS valor FROM contracts
    UNION ALL SELECT 'categoria_contrato' AS columna, 'categoria_contrato' AS dictionary, categoria_contrato AS valor FROM contracts
    UNION ALL SELECT 'afecto_a' AS columna, 'afecto_a' AS dictionary, afecto_a AS valor FROM contracts
)
SELECT columna, valor, count(*) AS filas FROM v
WHERE valor IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM dict d WHERE d.dictionary = v.dictionary AND d.key = strip_accents(regexp_replace(v.valor, '^\s+|\s+$', '', 'g')))
GROUP BY columna, valor
