-- Signed documents dated outside every employment span of their worker.
WITH fechas AS (  -- every free-form date text and the day it reads as
    SELECT t, coalesce(CASE WHEN regexp_full_match(s, '\d{4}-\d{1,2}-\d{1,2}') THEN try_strptime(s, '%Y-%m-%d') END,
                       CASE WHEN regexp_full_match(s, '\d{1,2}-\d{1,2}-\d{4}') THEN try_strptime(s, '%m-%d-%Y') END,
                       CASE WHEN regexp_full_match(s, '\d{1,2}-\d{1,2}-\d{4}') THEN try_strptime(s, '%d-%m-%Y') END)::DATE AS d
    FROM (SELECT t, substr(replace(regexp_replace(t, '^\s+|\s+$', '', 'g'), '/', '-'), 1, 10) AS s
          FROM (SELECT fecha_ini_relaboral AS t FROM contracts UNION SELECT fecha_fin_relaboral FROM contracts
                UNION SELECT fechaingreso FROM terminations UNION SELECT fechafiniquito FROM terminations))
), bajas AS (
    SELECT DISTINCT regexp_replace(replace(rut, '.', ''), '^\s+|\s+$', '', 'g') AS rut, i.d AS ingreso, f.d AS retiro
    FROM terminations LEFT JOIN fechas i ON i.t = fechaingreso LEFT JOIN fechas f ON f.t = fechafiniquito
    WHERE rut IS NOT NULL
), contratos AS (
    SELECT DISTINCT regexp_replace(replace(rut_trabajador, '.', ''), '^\s+|\s+$', '', 'g') AS rut, i.d AS inicio, f.d AS fin
    FROM contracts JOIN fechas i ON i.t = fecha_ini_relaboral LEFT JOIN fechas f ON f.t = fecha_fin_relaboral
    WHERE rut_trabajador IS NOT NULL AND i.d IS NOT NULL
), periodos AS (
    SELECT rut, ingreso AS desde, retiro AS hasta FROM bajas WHERE ingreso <= retiro
    UNION
    SELECT rut, inicio, hasta FROM (
        SELECT c.rut, inicio, coalesce(least(fin, min(retiro)), DATE '9999-12-31') AS hasta
        FROM contratos c LEFT JOIN bajas b ON b.rut = c.rut AND retiro >= inicio GROUP BY c.rut, inicio, fin)
    WHERE inicio <= hasta
), inicios AS (  -- days on which a span starts: nobody was employed the day before
    SELECT DISTINCT rut, desde FROM periodos p WHERE NOT EXISTS (
        SELECT 1 FROM periodos q WHERE q.rut = p.rut AND q.desde < p.desde AND q.hasta >= p.desde - 1)
), finales AS (  -- days on which a span ends: nobody was employed the day after
    SELECT DISTINCT rut, hasta FROM periodos p WHERE NOT EXISTS (
        SELECT 1 FROM periodos q WHERE q.rut = p.rut AND q.hasta > p.hasta AND q.desde - 1 <= p.hasta)
), spans AS (
    SELECT i.rut, i.desde, min(hasta) AS hasta FROM inicios i JOIN finales f ON f.rut = i.rut AND hasta >= desde
    GROUP BY i.rut, i.desde
), firmados AS (
    SELECT DISTINCT client, id_documento, rut, try_strptime(flog, '%Y-%m-%d %H:%M:%S')::DATE AS fecha
    FROM signatures WHERE firma_del_colaborador = 'Firmado Colaborador' AND rut IS NOT NULL
      AND regexp_full_match(flog, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
)
SELECT client, id_documento, d.rut, fecha,
       min(CASE WHEN fecha < desde THEN desde - fecha WHEN fecha > hasta THEN fecha - hasta WHEN desde IS NOT NULL THEN 0 END) AS dias
FROM firmados d LEFT JOIN spans s ON s.rut = regexp_replace(replace(d.rut, '.', ''), '^\s+|\s+$', '', 'g')
WHERE fecha IS NOT NULL
GROUP BY client, id_documento, d.rut, fecha HAVING dias IS NULL OR dias > 0
