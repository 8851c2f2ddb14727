SELECT CAST(regexp_extract(file_name, '^delete\.u([0-9]+)\.([0-9]+)$', 1) AS INTEGER) AS batch,
       CAST(regexp_extract(line, '^(-?[0-9]+)(\||\);)$', 1) AS BIGINT) AS o_orderkey
FROM refresh_files
WHERE regexp_matches(file_name, '^delete\.u[0-9]+\.[0-9]+$')
  AND regexp_matches(line, '^-?[0-9]+(\||\);)$')
