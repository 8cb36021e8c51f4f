-- Current version of every cell of service rows whose key starts with 201404.
SELECT row_key, family, qualifier, arg_max(value, written_at) AS value, max(written_at) AS written_at
FROM vas_cells WHERE starts_with(row_key, '201404') GROUP BY row_key, family, qualifier
