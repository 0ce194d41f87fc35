-- search_messages: reference result in DuckDB SQL over the log tables.
-- @records
-- @dated
, searches AS (
  SELECT unnest(['timeout pool', 'IllegalStateException ledger', '1000', 'Пользователь']) AS search
), worded AS (
  SELECT *, regexp_extract_all(translate(message, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[\p{L}\p{M}\p{N}]+') AS words FROM once
)
SELECT search, file_id, byte_offset, level, message FROM worded JOIN searches ON list_has_all(words,
  regexp_extract_all(translate(search, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[\p{L}\p{M}\p{N}]+'))
