-- daily_report_runs: reference result in DuckDB SQL over the log tables.
-- @records
, dates AS (
  SELECT file_id, CAST(modified_at AS DATE) AS changed FROM log_files
  WHERE strpos(path, '/') = 0 AND NOT starts_with(path, '.') AND NOT starts_with(path, '_')
), runs AS (
  SELECT DISTINCT changed AS run_date FROM dates
), seen AS (
  SELECT run_date, m.*, l.interval_label FROM runs JOIN dates ON changed <= run_date JOIN measured m USING (file_id)
  LEFT JOIN (SELECT DISTINCT file_id, byte_offset, interval_label FROM labelled) l USING (file_id, byte_offset)
), found AS (
  SELECT run_date, 'MR1' AS report, level AS label, count(*) AS value FROM seen
  WHERE time_text BETWEEN '02:28:27.282' AND '03:39:59.629' GROUP BY ALL
  UNION ALL
  SELECT run_date, 'MR2', interval_label, count(*) FROM seen WHERE level = 'ERROR' AND interval_label IS NOT NULL GROUP BY ALL
  UNION ALL
  SELECT run_date, 'MR3', level, count(*) FROM seen GROUP BY ALL
  UNION ALL
  SELECT run_date, 'MR4', level, max_by(line_len, message_len * 1000000 + line_len) FROM seen GROUP BY ALL
)
SELECT run_date, report, label, value,
  row_number() OVER (PARTITION BY run_date, report ORDER BY CASE WHEN report = 'MR2' THEN value END DESC,
    CASE WHEN report = 'MR2' THEN label END DESC, label) AS position,
  run_date = (SELECT max(run_date) FROM runs) AS current
FROM found
