WITH split AS (
    SELECT CAST(regexp_extract(file_name, '^lineitem\.tbl\.u([0-9]+)\.([0-9]+)$', 1) AS INTEGER) AS batch,
           string_split(line, '|') AS parts
    FROM refresh_files
    WHERE regexp_matches(file_name, '^lineitem\.tbl\.u[0-9]+\.[0-9]+$')
), shaped AS (
    SELECT * FROM split WHERE len(parts) = 17 AND parts[17] = ''
)
SELECT batch,
       CASE WHEN parts[1] = '' THEN NULL WHEN regexp_full_match(parts[1], '-?[0-9]+') THEN TRY_CAST(parts[1] AS BIGINT) END AS l_orderkey,
       CASE WHEN parts[2] = '' THEN NULL WHEN regexp_full_match(parts[2], '-?[0-9]+') THEN TRY_CAST(parts[2] AS BIGINT) END AS l_partkey,
       CASE WHEN parts[3] = '' THEN NULL WHEN regexp_full_match(parts[3], '-?[0-9]+') THEN TRY_CAST(parts[3] AS BIGINT) END AS l_suppkey,
       CASE WHEN parts[4] = '' THEN NULL WHEN regexp_full_match(parts[4], '-?[0-9]+') THEN TRY_CAST(parts[4] AS INTEGER) END AS l_linenumber,
       CASE WHEN parts[5] = '' THEN NULL WHEN regexp_full_match(parts[5], '-?[0-9]{1,13}(\.[0-9]{2})?') THEN CAST(parts[5] AS DECIMAL(15,2)) END AS l_quantity,
       CASE WHEN parts[6] = '' THEN NULL WHEN regexp_full_match(parts[6], '-?[0-9]{1,13}(\.[0-9]{1,2})?') THEN CAST(parts[6] AS DECIMAL(15,2)) END AS l_extendedprice,
       CASE WHEN parts[7] = '' THEN NULL WHEN regexp_full_match(parts[7], '-?[0-9]{1,13}(\.[0-9]{1,2})?') THEN CAST(parts[7] AS DECIMAL(15,2)) END AS l_discount,
       CASE WHEN parts[8] = '' THEN NULL WHEN regexp_full_match(parts[8], '-?[0-9]{1,13}(\.[0-9]{1,2})?') THEN CAST(parts[8] AS DECIMAL(15,2)) END AS l_tax,
       parts[9] AS l_returnflag,
       parts[10] AS l_linestatus,
       CASE WHEN parts[11] = '' THEN NULL WHEN regexp_full_match(parts[11], '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(TRY_STRPTIME(parts[11], '%Y-%m-%d') AS DATE) END AS l_shipdate,
       CASE WHEN parts[12] = '' THEN NULL WHEN regexp_full_match(parts[12], '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(TRY_STRPTIME(parts[12], '%Y-%m-%d') AS DATE) END AS l_commitdate,
       CASE WHEN parts[13] = '' THEN NULL WHEN regexp_full_match(parts[13], '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(TRY_STRPTIME(parts[13], '%Y-%m-%d') AS DATE) END AS l_receiptdate,
       parts[14] AS l_shipinstruct,
       parts[15] AS l_shipmode,
       parts[16] AS l_comment
FROM shaped
WHERE (parts[1] = '' OR (CASE WHEN parts[1] = '' THEN NULL WHEN regexp_full_match(parts[1], '-?[0-9]+') THEN TRY_CAST(parts[1] AS BIGINT) END) IS NOT NULL)
  AND (parts[2] = '' OR (CASE WHEN parts[2] = '' THEN NULL WHEN regexp_full_match(parts[2], '-?[0-9]+') THEN TRY_CAST(parts[2] AS BIGINT) END) IS NOT NULL)
  AND (parts[3] = '' OR (CASE WHEN parts[3] = '' THEN NULL WHEN regexp_full_match(parts[3], '-?[0-9]+') THEN TRY_CAST(parts[3] AS BIGINT) END) IS NOT NULL)
  AND (parts[4] = '' OR (CASE WHEN parts[4] = '' THEN NULL WHEN regexp_full_match(parts[4], '-?[0-9]+') THEN TRY_CAST(parts[4] AS INTEGER) END) IS NOT NULL)
  AND (parts[5] = '' OR (CASE WHEN parts[5] = '' THEN NULL WHEN regexp_full_match(parts[5], '-?[0-9]{1,13}(\.[0-9]{2})?') THEN CAST(parts[5] AS DECIMAL(15,2)) END) IS NOT NULL)
  AND (parts[6] = '' OR (CASE WHEN parts[6] = '' THEN NULL WHEN regexp_full_match(parts[6], '-?[0-9]{1,13}(\.[0-9]{1,2})?') THEN CAST(parts[6] AS DECIMAL(15,2)) END) IS NOT NULL)
  AND (parts[7] = '' OR (CASE WHEN parts[7] = '' THEN NULL WHEN regexp_full_match(parts[7], '-?[0-9]{1,13}(\.[0-9]{1,2})?') THEN CAST(parts[7] AS DECIMAL(15,2)) END) IS NOT NULL)
  AND (parts[8] = '' OR (CASE WHEN parts[8] = '' THEN NULL WHEN regexp_full_match(parts[8], '-?[0-9]{1,13}(\.[0-9]{1,2})?') THEN CAST(parts[8] AS DECIMAL(15,2)) END) IS NOT NULL)
  AND (parts[11] = '' OR (CASE WHEN parts[11] = '' THEN NULL WHEN regexp_full_match(parts[11], '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(TRY_STRPTIME(parts[11], '%Y-%m-%d') AS DATE) END) IS NOT NULL)
  AND (parts[12] = '' OR (CASE WHEN parts[12] = '' THEN NULL WHEN regexp_full_match(parts[12], '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(TRY_STRPTIME(parts[12], '%Y-%m-%d') AS DATE) END) IS NOT NULL)
  AND (parts[13] = '' OR (CASE WHEN parts[13] = '' THEN NULL WHEN regexp_full_match(parts[13], '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(TRY_STRPTIME(parts[13], '%Y-%m-%d') AS DATE) END) IS NOT NULL)
