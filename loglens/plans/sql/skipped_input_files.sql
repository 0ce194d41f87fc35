-- skipped_input_files: reference result in DuckDB SQL over the log tables.
-- @records
SELECT f.file_id, f.path,
  CASE WHEN strpos(f.path, '/') > 0 THEN 'subfolder' WHEN starts_with(f.path, '.') THEN 'hidden' ELSE 'underscore' END AS reason,
  (SELECT count(*) FROM log_lines l WHERE l.file_id = f.file_id) AS line_count
FROM log_files f
WHERE strpos(f.path, '/') > 0 OR starts_with(f.path, '.') OR starts_with(f.path, '_')
