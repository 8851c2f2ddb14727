WITH split AS (
    SELECT CAST(regexp_extract(file_name, '^orders\.tbl\.u([0-9]+)\.([0-9]+)$', 1) AS INTEGER) AS batch,
           string_split(line, '|') AS parts
    FROM refresh_files
    WHERE regexp_matches(file_name, '^orders\.tbl\.u[0-9]+\.[0-9]+$')
), shaped AS (
    SELECT * FROM split WHERE len(parts) = 10 AND parts[10] = ''
)
SELECT batch,
       CASE WHEN parts[1] = '' THEN NULL WHEN regexp_full_match(parts[1], '-?[0-9]+') THEN TRY_CAST(parts[1] AS BIGINT) END AS o_orderkey,
       CASE WHEN parts[2] = '' THEN NULL WHEN regexp_full_match(parts[2], '-?[0-9]+') THEN TRY_CAST(parts[2] AS BIGINT) END AS o_custkey,
       parts[3] AS o_orderstatus,
       CASE WHEN parts[4] = '' THEN NULL WHEN regexp_full_match(parts[4], '-?[0-9]{1,13}(\.[0-9]{1,2})?') THEN CAST(parts[4] AS DECIMAL(15,2)) END AS o_totalprice,
       CASE WHEN parts[5] = '' THEN NULL WHEN regexp_full_match(parts[5], '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(TRY_STRPTIME(parts[5], '%Y-%m-%d') AS DATE) END AS o_orderdate,
       parts[6] AS o_orderpriority,
       parts[7] AS o_clerk,
       CASE WHEN parts[8] = '' THEN NULL WHEN regexp_full_match(parts[8], '-?[0-9]+') THEN TRY_CAST(parts[8] AS INTEGER) END AS o_shippriority,
       parts[9] AS o_comment
FROM shaped
WHERE (parts[1] = '' OR (CASE WHEN parts[1] = '' THEN NULL WHEN regexp_full_match(parts[1], '-?[0-9]+') THEN TRY_CAST(parts[1] AS BIGINT) END) IS NOT NULL)
  AND (parts[2] = '' OR (CASE WHEN parts[2] = '' THEN NULL WHEN regexp_full_match(parts[2], '-?[0-9]+') THEN TRY_CAST(parts[2] AS BIGINT) END) IS NOT NULL)
  AND (parts[4] = '' OR (CASE WHEN parts[4] = '' THEN NULL WHEN regexp_full_match(parts[4], '-?[0-9]{1,13}(\.[0-9]{1,2})?') THEN CAST(parts[4] AS DECIMAL(15,2)) END) IS NOT NULL)
  AND (parts[5] = '' OR (CASE WHEN parts[5] = '' THEN NULL WHEN regexp_full_match(parts[5], '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(TRY_STRPTIME(parts[5], '%Y-%m-%d') AS DATE) END) IS NOT NULL)
  AND (parts[8] = '' OR (CASE WHEN parts[8] = '' THEN NULL WHEN regexp_full_match(parts[8], '-?[0-9]+') THEN TRY_CAST(parts[8] AS INTEGER) END) IS NOT NULL)
