-- level_counts_per_host: reference result in DuckDB SQL over the log tables.
-- @records
SELECT f.host, r.level, count(*) AS n
FROM records r JOIN log_files f ON f.file_id = r.file_id
GROUP BY f.host, r.level ORDER BY f.host, r.level
