-- late_line_counts: reference result in DuckDB SQL over the log tables.
-- @records
, timed AS (
  SELECT DISTINCT file_id, byte_offset,
    CAST(substr(time_text, 1, 2) || substr(time_text, 4, 2) || rpad(substr(time_text, 7, 2), 2, '0')
      || rpad(substr(time_text, 10), 9, '0') AS BIGINT) AS clock
  FROM records
  WHERE regexp_full_match(time_text, '([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9](\.[0-9]{1,9})?)?')
), compared AS (
  SELECT file_id, clock < lag(clock) OVER (PARTITION BY file_id ORDER BY byte_offset) AS late FROM timed
)
SELECT c.file_id, f.path, count(*) AS timed_lines, count(*) FILTER (WHERE late) AS late_lines
FROM compared c JOIN log_files f ON f.file_id = c.file_id
GROUP BY c.file_id, f.path ORDER BY c.file_id
