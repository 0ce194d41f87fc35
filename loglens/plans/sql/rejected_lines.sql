-- rejected_lines: reference result in DuckDB SQL over the log tables.
-- @records
SELECT file_id, byte_offset, line FROM lines
WHERE NOT regexp_full_match(line, '([^\n\r\x{85}\x{2028}\x{2029}]+)[\t\n\x0B\f\r ]\[([^\n\r\x{85}\x{2028}\x{2029}]+)\][\t\n\x0B\f\r ]+(WARN|ERROR|DEBUG|INFO)[\t\n\x0B\f\r ]+([^\n\r\x{85}\x{2028}\x{2029}]+)[\t\n\x0B\f\r ]+-[\t\n\x0B\f\r ]+([^\n\r\x{85}\x{2028}\x{2029}]+)[\t\n\x0B\f\r ]*')
