-- warnings_before_errors: reference result in DuckDB SQL over the log tables.
-- @records
-- @dated
, kinds AS (
  SELECT file_id, byte_offset, host, level, logged_at,
    regexp_replace(rtrim(message, ' '), '[A-Za-z0-9]*[0-9][A-Za-z0-9]*', '#', 'g') AS kind
  FROM once WHERE level IN ('WARN', 'ERROR') AND logged_at IS NOT NULL AND host IS NOT NULL
)
SELECT w.kind AS warning, e.kind AS error, count(DISTINCT (w.file_id, w.byte_offset)) AS warnings,
  count(DISTINCT (e.file_id, e.byte_offset)) AS errors,
  (SELECT count(*) FROM kinds k WHERE k.level = 'WARN' AND k.kind = w.kind) AS all_warnings,
  (SELECT count(*) FROM kinds k WHERE k.level = 'ERROR' AND k.kind = e.kind) AS all_errors
FROM kinds w JOIN kinds e ON w.host = e.host AND e.logged_at > w.logged_at AND e.logged_at <= w.logged_at + INTERVAL 60 SECOND
WHERE w.level = 'WARN' AND e.level = 'ERROR' GROUP BY ALL
