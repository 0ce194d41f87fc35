-- level_counts: reference result in DuckDB SQL over the log tables.
-- @records
SELECT level, count(*) AS n FROM records GROUP BY level ORDER BY level
