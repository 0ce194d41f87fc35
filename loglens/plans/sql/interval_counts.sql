-- interval_counts: reference result in DuckDB SQL over the log tables.
-- @records
SELECT interval_label, count(*) AS n FROM labelled
WHERE level = 'ERROR' AND regexp_full_match(message, '(.*?)') GROUP BY interval_label
