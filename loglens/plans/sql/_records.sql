-- Shared definitions for the reference queries (DuckDB dialect, RE2 regular
-- expressions). The line grammar is written with explicit classes so that
-- RE2 reads it as Java does: "." is any character but \n, \r, U+0085,
-- U+2028 and U+2029, and \s is one of blank, \t, \n, \x0B, \f, \r.
WITH lines AS (
  SELECT l.file_id, l.byte_offset,
         CASE WHEN l.byte_offset = 0 AND starts_with(l.line, chr(65279))
              THEN substr(l.line, 2) ELSE l.line END AS line
  FROM log_lines l
  WHERE l.file_id IN (
    SELECT file_id FROM log_files
    WHERE strpos(path, '/') = 0 AND NOT starts_with(path, '.') AND NOT starts_with(path, '_'))
),
records AS (
  SELECT file_id, byte_offset, line,
    regexp_extract(line, '\A(?:([^\n\r\x{85}\x{2028}\x{2029}]+)[\t\n\x0B\f\r ]\[([^\n\r\x{85}\x{2028}\x{2029}]+)\][\t\n\x0B\f\r ]+(WARN|ERROR|DEBUG|INFO)[\t\n\x0B\f\r ]+([^\n\r\x{85}\x{2028}\x{2029}]+)[\t\n\x0B\f\r ]+-[\t\n\x0B\f\r ]+([^\n\r\x{85}\x{2028}\x{2029}]+)[\t\n\x0B\f\r ]*)\z', 1) AS time_text,
    regexp_extract(line, '\A(?:([^\n\r\x{85}\x{2028}\x{2029}]+)[\t\n\x0B\f\r ]\[([^\n\r\x{85}\x{2028}\x{2029}]+)\][\t\n\x0B\f\r ]+(WARN|ERROR|DEBUG|INFO)[\t\n\x0B\f\r ]+([^\n\r\x{85}\x{2028}\x{2029}]+)[\t\n\x0B\f\r ]+-[\t\n\x0B\f\r ]+([^\n\r\x{85}\x{2028}\x{2029}]+)[\t\n\x0B\f\r ]*)\z', 2) AS thread,
    regexp_extract(line, '\A(?:([^\n\r\x{85}\x{2028}\x{2029}]+)[\t\n\x0B\f\r ]\[([^\n\r\x{85}\x{2028}\x{2029}]+)\][\t\n\x0B\f\r ]+(WARN|ERROR|DEBUG|INFO)[\t\n\x0B\f\r ]+([^\n\r\x{85}\x{2028}\x{2029}]+)[\t\n\x0B\f\r ]+-[\t\n\x0B\f\r ]+([^\n\r\x{85}\x{2028}\x{2029}]+)[\t\n\x0B\f\r ]*)\z', 3) AS level,
    regexp_extract(line, '\A(?:([^\n\r\x{85}\x{2028}\x{2029}]+)[\t\n\x0B\f\r ]\[([^\n\r\x{85}\x{2028}\x{2029}]+)\][\t\n\x0B\f\r ]+(WARN|ERROR|DEBUG|INFO)[\t\n\x0B\f\r ]+([^\n\r\x{85}\x{2028}\x{2029}]+)[\t\n\x0B\f\r ]+-[\t\n\x0B\f\r ]+([^\n\r\x{85}\x{2028}\x{2029}]+)[\t\n\x0B\f\r ]*)\z', 4) AS logger,
    regexp_extract(line, '\A(?:([^\n\r\x{85}\x{2028}\x{2029}]+)[\t\n\x0B\f\r ]\[([^\n\r\x{85}\x{2028}\x{2029}]+)\][\t\n\x0B\f\r ]+(WARN|ERROR|DEBUG|INFO)[\t\n\x0B\f\r ]+([^\n\r\x{85}\x{2028}\x{2029}]+)[\t\n\x0B\f\r ]+-[\t\n\x0B\f\r ]+([^\n\r\x{85}\x{2028}\x{2029}]+)[\t\n\x0B\f\r ]*)\z', 5) AS message
  FROM lines
  WHERE regexp_full_match(line, '([^\n\r\x{85}\x{2028}\x{2029}]+)[\t\n\x0B\f\r ]\[([^\n\r\x{85}\x{2028}\x{2029}]+)\][\t\n\x0B\f\r ]+(WARN|ERROR|DEBUG|INFO)[\t\n\x0B\f\r ]+([^\n\r\x{85}\x{2028}\x{2029}]+)[\t\n\x0B\f\r ]+-[\t\n\x0B\f\r ]+([^\n\r\x{85}\x{2028}\x{2029}]+)[\t\n\x0B\f\r ]*')
),
clocked AS (
  SELECT *,
    CASE WHEN regexp_full_match(time_text, '([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9](\.[0-9]{1,9})?)?')
         THEN CAST(substr(time_text, 1, 2) AS INTEGER) * 60 + CAST(substr(time_text, 4, 2) AS INTEGER)
    END AS minute,
    CASE WHEN regexp_full_match(time_text, '([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9](\.[0-9]{1,9})?)?')
         THEN CAST(substr(time_text, 1, 2) AS INTEGER) * 3600 + CAST(substr(time_text, 4, 2) AS INTEGER) * 60
              + CASE WHEN length(time_text) >= 8 THEN CAST(substr(time_text, 7, 2) AS INTEGER) ELSE 0 END
    END AS second
  FROM records
),
labelled AS (
  SELECT *,
    printf('%02d:%02d:00-%02d:%02d:00', minute // 60, minute % 60, ((minute + 1) % 1440) // 60, ((minute + 1) % 1440) % 60) AS interval_label
  FROM clocked WHERE minute IS NOT NULL
),
measured AS (
  SELECT *,
    length(line) + length(regexp_replace(line, '[^\x{10000}-\x{10FFFF}]', '', 'g')) AS line_len,
    length(message) + length(regexp_replace(message, '[^\x{10000}-\x{10FFFF}]', '', 'g')) AS message_len
  FROM records
)
