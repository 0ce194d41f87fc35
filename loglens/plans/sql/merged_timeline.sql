-- merged_timeline: reference result in DuckDB SQL over the log tables.
-- @records
-- @dated
, placed AS (
  SELECT last_value(o.logged_at IGNORE NULLS) OVER (PARTITION BY l.file_id ORDER BY l.byte_offset) AS placed_at, l.file_id, l.byte_offset, l.line
  FROM (SELECT DISTINCT ON (file_id, byte_offset) * FROM lines) l LEFT JOIN once o USING (file_id, byte_offset)
)
SELECT row_number() OVER (ORDER BY placed_at NULLS FIRST, file_id, byte_offset) AS position, placed_at, file_id, byte_offset, line FROM placed
