-- interval_labels: reference result in DuckDB SQL over the log tables.
-- @records
SELECT file_id, byte_offset, line, time_text, thread, level, logger, message, interval_label FROM labelled
