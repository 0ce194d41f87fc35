-- busiest_intervals_skipping_bad_times: reference result in DuckDB SQL over the log tables.
-- @records
SELECT row_number() OVER (ORDER BY n DESC, interval_label DESC) AS position, interval_label, n
FROM (SELECT interval_label, count(*) AS n FROM labelled
      WHERE level = 'ERROR' AND regexp_full_match(message, '(.*?)') GROUP BY interval_label)
ORDER BY position
