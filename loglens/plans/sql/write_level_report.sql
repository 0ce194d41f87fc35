-- write_level_report: reference result in DuckDB SQL over the log tables.
-- @records
SELECT row_number() OVER (ORDER BY level) AS line_no, level || ',' || CAST(n AS VARCHAR) AS text
FROM (SELECT level, count(*) AS n FROM records GROUP BY level) ORDER BY line_no
