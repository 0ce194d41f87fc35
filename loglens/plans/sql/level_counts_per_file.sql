-- level_counts_per_file: reference result in DuckDB SQL over the log tables.
-- @records
SELECT r.file_id, f.path, r.level, count(*) AS n
FROM records r JOIN log_files f ON f.file_id = r.file_id
GROUP BY r.file_id, f.path, r.level ORDER BY r.file_id, r.level
