-- read_log_lines: reference result in DuckDB SQL over the log tables.
-- @records
SELECT file_id, byte_offset, line FROM lines
