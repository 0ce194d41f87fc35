-- tumbling_interval_counts: reference result in DuckDB SQL over the log tables.
-- @records
SELECT row_number() OVER (ORDER BY n DESC, interval_label DESC) AS position, interval_label, n
FROM (SELECT printf('%02d:%02d:%02d-%02d:%02d:%02d',
               w // 3600, (w // 60) % 60, w % 60,
               ((w + 300) % 86400) // 3600, (((w + 300) % 86400) // 60) % 60, (w + 300) % 60) AS interval_label,
             count(*) AS n
      FROM (SELECT (second // 300) * 300 AS w FROM clocked WHERE level = 'ERROR' AND second IS NOT NULL)
      GROUP BY interval_label)
ORDER BY position
