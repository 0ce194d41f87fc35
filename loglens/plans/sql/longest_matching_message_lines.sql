-- longest_matching_message_lines: reference result in DuckDB SQL over the log tables.
-- @records
SELECT level, line_len FROM measured
WHERE regexp_full_match(message, '.*tenant=.*')
QUALIFY row_number() OVER (PARTITION BY level ORDER BY message_len DESC, line_len DESC) = 1
ORDER BY level
