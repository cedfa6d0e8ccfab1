-- Months before January 2026 in which each signed requirement was satisfied, and the gaps since.
WITH s AS (
    SELECT client, trim(replace(rut, '.', ''), ' ' || chr(9) || chr(10) || chr(13)) AS rut, CASE WHEN tipo_del_documento = 'AnexoPersonalizado' AND nombre_del_documento = 'KIT PREVENCION DE RIESGOS'
                THEN nombre_del_documento ELSE tipo_del_documento END AS tipo,
           CAST(date_trunc('month', strptime(flog, '%Y-%m-%d %H:%M:%S')) AS DATE) AS mes
    FROM signatures
    WHERE firma_del_colaborador = 'Firmado Colaborador' AND flog < '2026-01-01'
      AND client NOT IN (SELECT client FROM signatures WHERE flog IS NOT NULL AND (NOT regexp_full_match(flog, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') OR try_strptime(flog, '%Y-%m-%d %H:%M:%S') IS NULL))
), h AS (
    SELECT s.client, s.rut, r.Documentos_subcontrataley, list_sort(list(DISTINCT s.mes)) AS meses
    FROM s JOIN requirements r ON r.documento_cr_carpeta2 = s.tipo
    WHERE s.tipo IN ('KIT PREVENCION DE RIESGOS', 'Contrato') AND s.rut IS NOT NULL
    GROUP BY ALL
)
SELECT client, rut, Documentos_subcontrataley, meses,
       [CAST(m AS DATE) FOR m IN generate_series(CAST(meses[1] AS TIMESTAMP), TIMESTAMP '2025-12-01', INTERVAL 1 MONTH)
        IF NOT list_contains(meses, CAST(m AS DATE))] AS faltantes
FROM h
