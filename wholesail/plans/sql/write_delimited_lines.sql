SELECT coalesce(CAST(l_orderkey AS VARCHAR), '') || '|'
    || coalesce(CAST(l_partkey AS VARCHAR), '') || '|'
    || coalesce(CAST(l_suppkey AS VARCHAR), '') || '|'
    || coalesce(CAST(l_linenumber AS VARCHAR), '') || '|'
    || coalesce(CASE WHEN l_quantity = floor(l_quantity) THEN CAST(CAST(l_quantity AS BIGINT) AS VARCHAR)
                     ELSE CAST(l_quantity AS VARCHAR) END, '') || '|'
    || coalesce(CAST(l_extendedprice AS VARCHAR), '') || '|'
    || coalesce(CAST(l_discount AS VARCHAR), '') || '|'
    || coalesce(CAST(l_tax AS VARCHAR), '') || '|'
    || coalesce(l_returnflag, '') || '|'
    || coalesce(l_linestatus, '') || '|'
    || coalesce(CAST(l_shipdate AS VARCHAR), '') || '|'
    || coalesce(CAST(l_commitdate AS VARCHAR), '') || '|'
    || coalesce(CAST(l_receiptdate AS VARCHAR), '') || '|'
    || coalesce(l_shipinstruct, '') || '|'
    || coalesce(l_shipmode, '') || '|'
    || coalesce(l_comment, '') || '|' AS line
FROM wh_lineitem
