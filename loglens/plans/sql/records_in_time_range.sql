-- records_in_time_range: reference result in DuckDB SQL over the log tables.
-- @records
SELECT file_id, byte_offset, line, time_text, thread, level, logger, message FROM records
WHERE time_text BETWEEN '02:28:27.282' AND '03:39:59.629'
