-- bad_time_records: reference result in DuckDB SQL over the log tables.
-- @records
SELECT file_id, byte_offset, level, time_text FROM clocked WHERE minute IS NULL
