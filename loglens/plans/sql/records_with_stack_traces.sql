-- records_with_stack_traces: reference result in DuckDB SQL over the log tables.
-- @records
, once AS (
  SELECT DISTINCT l.file_id, l.byte_offset, l.line, r.level, r.logger, r.message,
    r.level IS NULL AND NOT regexp_matches(l.line, '\A([0-9]{1,2}:[0-9]{2}|[0-9]{4}-[0-9]{2}-[0-9]{2})') AS continued
  FROM lines l LEFT JOIN records r USING (file_id, byte_offset)
  WHERE NOT regexp_full_match(l.line, '[ \t]*')
), placed AS (
  SELECT *, max(CASE WHEN NOT continued THEN byte_offset END) OVER (PARTITION BY file_id ORDER BY byte_offset) AS head FROM once
), traces AS (
  SELECT file_id, head, list(line ORDER BY byte_offset) AS trace FROM placed WHERE continued AND head IS NOT NULL GROUP BY file_id, head
)
SELECT o.file_id, o.byte_offset, o.level, o.logger, o.message, t.trace,
  substr(list_filter(t.trace, lambda x: starts_with(x, 'Caused by: '))[-1], 12) AS cause
FROM traces t JOIN once o ON o.file_id = t.file_id AND o.byte_offset = t.head WHERE o.level IS NOT NULL
