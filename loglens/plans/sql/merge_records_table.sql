-- merge_records_table: one row per line position; copies of a position are identical rows.
-- @records
SELECT DISTINCT file_id, byte_offset, line, time_text, thread, level, logger, message FROM records
