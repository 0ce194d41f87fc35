-- level_counts_per_logger: records per logger and level.
-- @records
SELECT logger, level, count(*) AS n FROM records GROUP BY logger, level ORDER BY level, n DESC, logger
