-- level_counts_in_range: reference result in DuckDB SQL over the log tables.
-- @records
SELECT level, count(*) AS n FROM records
WHERE time_text BETWEEN '02:28:27.282' AND '03:39:59.629' AND regexp_full_match(message, '(.*?)')
GROUP BY level ORDER BY level
