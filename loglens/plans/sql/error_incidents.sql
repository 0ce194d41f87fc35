-- error_incidents: reference result in DuckDB SQL over the log tables.
-- @records
, file_dates AS (
  -- dates in one path stand at least two characters apart in these tables
  SELECT file_id, path, host, coalesce(
    list_filter(list_transform(regexp_extract_all(path, '(?:^|[^0-9])([0-9]{4}-[0-9]{2}-[0-9]{2})(?:$|[^0-9])', 1),
      lambda d: try_cast(d AS DATE)), lambda d: d IS NOT NULL)[1], CAST(modified_at AS DATE)) AS log_date
  FROM log_files
), dated AS (
  SELECT c.*, f.host, f.log_date,
    CASE WHEN c.minute IS NOT NULL THEN f.log_date + CAST(substr(CASE WHEN length(c.time_text) = 5 THEN c.time_text || ':00' ELSE c.time_text END, 1, 15) AS TIME) END AS logged_at
  FROM clocked c JOIN file_dates f USING (file_id)
)
, errors AS (
  SELECT date_trunc('minute', logged_at) AS m, host FROM dated WHERE level = 'ERROR' AND logged_at IS NOT NULL
), totals AS (
  SELECT m, count(*) AS total FROM errors GROUP BY m
), spikes AS (
  SELECT m, total FROM (
    SELECT m, total, coalesce(sum(total) OVER (
      ORDER BY m RANGE BETWEEN INTERVAL 60 MINUTE PRECEDING AND INTERVAL 1 MINUTE PRECEDING), 0) AS before
    FROM totals)
  WHERE total >= 5 AND 60 * total > 5 * before
), runs AS (
  SELECT m, total, m - to_minutes(row_number() OVER (ORDER BY m)) AS run FROM spikes
)
SELECT min(m) AS started_at, count(DISTINCT m) AS minutes, count(*) AS n, max(total) AS peak_n, count(DISTINCT host) AS hosts
FROM runs JOIN errors USING (m) GROUP BY run
