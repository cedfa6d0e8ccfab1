-- Every failed check of posted filing outcomes: null required fields and bad dates.
SELECT batch_id, flujo, campo, valor FROM (
    SELECT batch_id, flujo, 'fecha_contrato' AS campo, NULL AS valor, 1 AS o FROM filing_results WHERE fecha_contrato IS NULL
    UNION ALL SELECT batch_id, flujo, 'rut', NULL, 2 FROM filing_results WHERE rut IS NULL
    UNION ALL SELECT batch_id, flujo, 'estado', NULL, 3 FROM filing_results WHERE estado IS NULL
    UNION ALL SELECT batch_id, flujo, 'detalle', NULL, 4 FROM filing_results WHERE detalle IS NULL
    UNION ALL SELECT batch_id, flujo, 'fecha_contrato', fecha_contrato, 5 FROM filing_results
        WHERE fecha_contrato IS NOT NULL AND (CASE WHEN regexp_full_match(fecha_contrato, '\d{4}-\d{1,2}-\d{1,2}') THEN try_strptime(fecha_contrato, '%Y-%m-%d')::DATE END) IS NULL
)
