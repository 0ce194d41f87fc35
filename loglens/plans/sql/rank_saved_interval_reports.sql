-- rank_saved_interval_reports: reference result in DuckDB SQL over the saved report rows.
SELECT report_id, row_number() OVER (PARTITION BY report_id ORDER BY n DESC, interval_label DESC) AS position, interval_label, n
FROM (SELECT DISTINCT report_id,
        regexp_extract(line, '\A([0-9]{2}:[0-9]{2}:[0-9]{2}-[0-9]{2}:[0-9]{2}:[0-9]{2}),([0-9]+)\z', 1) AS interval_label,
        TRY_CAST(regexp_extract(line, '\A([0-9]{2}:[0-9]{2}:[0-9]{2}-[0-9]{2}:[0-9]{2}:[0-9]{2}),([0-9]+)\z', 2) AS BIGINT) AS n
      FROM saved_interval_reports
      WHERE regexp_full_match(line, '([0-9]{2}:[0-9]{2}:[0-9]{2}-[0-9]{2}:[0-9]{2}:[0-9]{2}),([0-9]+)'))
WHERE n IS NOT NULL
ORDER BY report_id, position
