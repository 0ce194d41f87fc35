-- Records per calendar hour and level, repeated lines each time.
-- @records
-- @dated
SELECT date_trunc('hour', logged_at) AS hour, level, count(*) AS n FROM dated WHERE logged_at IS NOT NULL GROUP BY ALL
