WITH lines AS (
    SELECT DISTINCT * FROM wh_lineitem
), expected AS (
    SELECT l_orderkey,
           CASE WHEN count(*) FILTER (WHERE l_linestatus = 'F') = count(*) THEN 'F'
                WHEN count(*) FILTER (WHERE l_linestatus = 'O') = count(*) THEN 'O'
                ELSE 'P' END AS expected_status,
           sum(floor(floor(CAST(l_extendedprice * 100 AS BIGINT) * (100 - CAST(l_discount * 100 AS BIGINT)) / 100)
                     * (100 + CAST(l_tax * 100 AS BIGINT)) / 100)) AS expected_cents
    FROM lines GROUP BY l_orderkey
), keyed AS (
    SELECT o_orderkey,
           bool_or(e.l_orderkey IS NOT NULL) AS has_lines,
           min(CASE WHEN e.l_orderkey IS NOT NULL AND o_orderstatus IS DISTINCT FROM expected_status
                    THEN o_orderstatus END) AS bad_status,
           min(CASE WHEN e.l_orderkey IS NOT NULL AND CAST(o_totalprice * 100 AS BIGINT) IS DISTINCT FROM expected_cents
                    THEN o_totalprice END) AS bad_total,
           min(expected_status) AS expected_status,
           min(expected_cents) AS expected_cents
    FROM wh_orders o LEFT JOIN expected e ON o_orderkey = e.l_orderkey
    WHERE o_orderkey IS NOT NULL
    GROUP BY o_orderkey
)
SELECT o_orderkey, 'no_lines' AS problem, CAST(NULL AS VARCHAR) AS stored, CAST(NULL AS VARCHAR) AS expected
FROM keyed WHERE NOT has_lines
UNION ALL
SELECT o_orderkey, 'status', bad_status, expected_status FROM keyed WHERE bad_status IS NOT NULL
UNION ALL
SELECT o_orderkey, 'total', CAST(bad_total AS VARCHAR),
       CAST(CAST(expected_cents AS DECIMAL(38,0)) / 100 AS DECIMAL(38,2))::VARCHAR
FROM keyed WHERE bad_total IS NOT NULL
