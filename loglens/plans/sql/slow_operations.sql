-- slow_operations: reference result in DuckDB SQL over the log tables.
-- @records
, timed AS (
  SELECT regexp_replace(rtrim(message, ' '), '[A-Za-z0-9]*[0-9][A-Za-z0-9]*', '#', 'g') AS template,
    try_cast(regexp_extract(message, '(?:^|[^A-Za-z0-9.,\-])([0-9]+) ms(?:$|[^A-Za-z0-9])', 1) AS BIGINT) AS ms
  FROM records
), ranked AS (
  SELECT *, cume_dist() OVER (PARTITION BY template ORDER BY ms) AS share FROM timed WHERE ms IS NOT NULL
)
SELECT template, count(*) AS n, min(ms) FILTER (WHERE share >= 0.5) AS p50_ms,
  min(ms) FILTER (WHERE share >= 0.95) AS p95_ms, max(ms) AS max_ms
FROM ranked GROUP BY template
