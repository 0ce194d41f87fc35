-- parse_saved_interval_rows: reference result in DuckDB SQL over the saved report rows.
SELECT report_id, line_no,
  regexp_extract(line, '\A([0-9]{2}:[0-9]{2}:[0-9]{2}-[0-9]{2}:[0-9]{2}:[0-9]{2}),([0-9]+)\z', 1) AS interval_label,
  TRY_CAST(regexp_extract(line, '\A([0-9]{2}:[0-9]{2}:[0-9]{2}-[0-9]{2}:[0-9]{2}:[0-9]{2}),([0-9]+)\z', 2) AS BIGINT) AS n
FROM saved_interval_reports
WHERE regexp_full_match(line, '([0-9]{2}:[0-9]{2}:[0-9]{2}-[0-9]{2}:[0-9]{2}:[0-9]{2}),([0-9]+)')
  AND TRY_CAST(regexp_extract(line, '\A([0-9]{2}:[0-9]{2}:[0-9]{2}-[0-9]{2}:[0-9]{2}:[0-9]{2}),([0-9]+)\z', 2) AS BIGINT) IS NOT NULL
