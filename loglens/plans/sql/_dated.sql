-- Records with their full date and time (dated), and each position once (once).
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
), once AS (
  SELECT DISTINCT ON (file_id, byte_offset) * FROM dated
)
