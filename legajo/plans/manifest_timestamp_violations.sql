-- Report rows whose non-null timestamp is not a valid strict yyyy-MM-dd HH:mm:ss value.
SELECT 'signatures' AS source, client, id_documento, flog FROM signatures
WHERE flog IS NOT NULL
  AND (NOT regexp_full_match(flog, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
       OR try_strptime(flog, '%Y-%m-%d %H:%M:%S') IS NULL)
UNION ALL
SELECT 'folder' AS source, client, id_documento, flog FROM folder
WHERE flog IS NOT NULL
  AND (NOT regexp_full_match(flog, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
       OR try_strptime(flog, '%Y-%m-%d %H:%M:%S') IS NULL)
