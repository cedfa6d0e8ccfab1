-- The fourteen coded contract columns decoded in place, keeping unmatched values.
WITH dict AS (
    SELECT dictionary, key, label FROM (
        SELECT dictionary, strip_accents(regexp_replace(code, '^\s+|\s+$', '', 'g')) AS key, label,
               row_number() OVER (PARTITION BY dictionary, strip_accents(regexp_replace(code, '^\s+|\s+$', '', 'g'))
                                  ORDER BY (code = strip_accents(regexp_replace(code, '^\s+|\s+$', '', 'g'))) DESC, code DESC) AS rn
        FROM code_lists) WHERE rn = 1
)
SELECT c.flujo, c.rut_trabajador,
       coalesce(d0.label, c.comuna) AS comuna,
       coalesce(d1.label, c.comuna_celebracion) AS comuna_celebracion,
       coalesce(d2.label, c.faena_comuna) AS faena_comuna,
       coalesce(d3.label, c.rem_periodo_pago) AS rem_periodo_pago,
       coalesce(d4.label, c.rem_forma_pago) AS rem_forma_pago,
       coalesce(d5.label, c.grat_forma_pago) AS grat_forma_pago,
       coalesce(d6.label, c.rem_afp) AS rem_afp,
       coalesce(d7.label, c.rem_anticipo) AS rem_anticipo,
       coalesce(d8.label, c.rem_salud) AS rem_salud,
       coalesce(d9.label, c.tipo_jornada) AS tipo_jornada,
       coalesce(d10.label, c.turnos) AS turnos,
       coalesce(d11.label, c.tipo_contrato) AS tipo_contrato,
       coalesce(d12.label, c.categoria_contrato) AS categoria_contrato,
       coalesce(d13.label, c.afecto_a) AS afecto_a
FROM contracts c
LEFT JOIN dict d0 ON d0.dictionary = 'comunas' AND d0.key = strip_accents(regexp_replace(c.comuna, '^\s+|\s+$', '', 'g'))
LEFT JOIN dict d1 ON d1.dictionary = 'comunas' AND d1.key = strip_accents(regexp_replace(c.comuna_celebracion, '^\s+|\s+$', '', 'g'))
LEFT JOIN dict d2 ON d2.dictionary = 'comunas' AND d2.key = strip_accents(regexp_replace(c.faena_comuna, '^\s+|\s+$', '', 'g'))
LEFT JOIN dict d3 ON d3.dictionary = 'rem_periodo_pago' AND d3.key = strip_accents(regexp_replace(c.rem_periodo_pago, '^\s+|\s+$', '', 'g'))
LEFT JOIN dict d4 ON d4.dictionary = 'rem_forma_pago' AND d4.key = strip_accents(regexp_replace(c.rem_forma_pago, '^\s+|\s+$', '', 'g'))
LEFT JOIN dict d5 ON d5.dictionary = 'grat_forma_pago' AND d5.key = strip_accents(regexp_replace(c.grat_forma_pago, '^\s+|\s+$', '', 'g'))
LEFT JOIN dict d6 ON d6.dictionary = 'rem_afp' AND d6.key = strip_accents(regexp_replace(c.rem_afp, '^\s+|\s+$', '', 'g'))
LEFT JOIN dict d7 ON d7.dictionary = 'rem_anticipo' AND d7.key = strip_accents(regexp_replace(c.rem_anticipo, '^\s+|\s+$', '', 'g'))
LEFT JOIN dict d8 ON d8.dictionary = 'rem_salud' AND d8.key = strip_accents(regexp_replace(c.rem_salud, '^\s+|\s+$', '', 'g'))
LEFT JOIN dict d9 ON d9.dictionary = 'tipo_jornada' AND d9.key = strip_accents(regexp_replace(c.tipo_jornada, '^\s+|\s+$', '', 'g'))
LEFT JOIN dict d10 ON d10.dictionary = 'turnos' AND d10.key = strip_accents(regexp_replace(c.turnos, '^\s+|\s+$', '', 'g'))
LEFT JOIN dict d11 ON d11.dictionary = 'tipo_contrato' AND d11.key = strip_accents(regexp_replace(c.tipo_contrato, '^\s+|\s+$', '', 'g'))
LEFT JOIN dict d12 ON d12.dictionary = 'categoria_contrato' AND d12.key = strip_accents(regexp_replace(c.categoria_contrato, '^\s+|\s+$', '', 'g'))
LEFT JOIN dict d13 ON d13.dictionary = 'afecto_a' AND d13.key = strip_accents(regexp_replace(c.afecto_a, '^\s+|\s+$', '', 'g'))
