WITH deletes AS (
    SELECT CAST(regexp_extract(file_name, '^delete\.u([0-9]+)\.([0-9]+)$', 1) AS INTEGER) AS batch,
           CAST(regexp_extract(line, '^(-?[0-9]+)(\||\);)$', 1) AS BIGINT) AS o_orderkey,
           regexp_matches(line, '^-?[0-9]+(\||\);)$') AS parsed
    FROM refresh_files
    WHERE regexp_matches(file_name, '^delete\.u[0-9]+\.[0-9]+$')
), keys AS (
    SELECT o_orderkey, min(batch) AS first_batch FROM deletes WHERE parsed GROUP BY o_orderkey
)
SELECT b.batch,
       CAST((SELECT count(DISTINCT o_orderkey) FROM deletes d WHERE d.batch = b.batch AND parsed) AS BIGINT) AS delete_keys,
       CAST((SELECT count(*) FROM wh_orders o JOIN keys k ON o.o_orderkey = k.o_orderkey
             WHERE k.first_batch = b.batch) AS BIGINT) AS orders_deleted,
       CAST((SELECT count(*) FROM wh_lineitem l JOIN keys k ON l.l_orderkey = k.o_orderkey
             WHERE k.first_batch = b.batch) AS BIGINT) AS lines_deleted
FROM (SELECT DISTINCT batch FROM deletes) AS b
ORDER BY b.batch
