-- busiest_intervals_all_levels: reference result in DuckDB SQL over the log tables.
-- @records
SELECT level, row_number() OVER (PARTITION BY level ORDER BY n DESC, interval_label DESC) AS position, interval_label, n
FROM (SELECT level, interval_label, count(*) AS n FROM labelled GROUP BY level, interval_label)
ORDER BY level, position
