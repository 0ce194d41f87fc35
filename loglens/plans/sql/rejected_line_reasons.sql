-- rejected_line_reasons: rejected lines per reason; "\s" is written as Java reads it.
-- @records
SELECT reason, count(*) AS n FROM (
  SELECT CASE
    WHEN line IS NULL OR regexp_full_match(line, '[\t\n\x0B\f\r ]*') THEN 'blank'
    WHEN regexp_matches(line, '\A[\t\n\x0B\f\r ]*(at |Caused by: |\.\.\. [0-9]+ more)') THEN 'stack_trace'
    WHEN regexp_matches(line, '[\n\r\x{85}\x{2028}\x{2029}]') THEN 'line_terminator'
    WHEN NOT regexp_matches(line, '[\t\n\x0B\f\r ](WARN|ERROR|DEBUG|INFO)[\t\n\x0B\f\r ]') THEN 'no_level'
    WHEN NOT regexp_matches(line, '[\t\n\x0B\f\r ]-[\t\n\x0B\f\r ]') THEN 'no_separator'
    ELSE 'other' END AS reason
  FROM lines
  WHERE NOT regexp_full_match(line, '([^\n\r\x{85}\x{2028}\x{2029}]+)[\t\n\x0B\f\r ]\[([^\n\r\x{85}\x{2028}\x{2029}]+)\][\t\n\x0B\f\r ]+(WARN|ERROR|DEBUG|INFO)[\t\n\x0B\f\r ]+([^\n\r\x{85}\x{2028}\x{2029}]+)[\t\n\x0B\f\r ]+-[\t\n\x0B\f\r ]+([^\n\r\x{85}\x{2028}\x{2029}]+)[\t\n\x0B\f\r ]*')
)
GROUP BY reason ORDER BY reason
