-- run_all_reports: reference result in DuckDB SQL over the log tables.
-- @records
SELECT report, label, value, position FROM (
  SELECT 'MR1' AS report, level AS label, count(*) AS value, row_number() OVER (ORDER BY level) AS position
  FROM records WHERE time_text BETWEEN '02:28:27.282' AND '03:39:59.629' AND regexp_full_match(message, '(.*?)')
  GROUP BY level
  UNION ALL
  SELECT 'MR2', interval_label, n, row_number() OVER (ORDER BY n DESC, interval_label DESC)
  FROM (SELECT interval_label, count(*) AS n FROM labelled
        WHERE level = 'ERROR' AND regexp_full_match(message, '(.*?)') GROUP BY interval_label)
  UNION ALL
  SELECT 'MR3', level, count(*), row_number() OVER (ORDER BY level) FROM records GROUP BY level
  UNION ALL
  SELECT 'MR4', level, line_len, row_number() OVER (ORDER BY level)
  FROM (SELECT level, line_len FROM measured
        QUALIFY row_number() OVER (PARTITION BY level ORDER BY message_len DESC, line_len DESC) = 1)
) ORDER BY report, position
