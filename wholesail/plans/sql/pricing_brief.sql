SELECT l_returnflag, l_linestatus, CAST(count(*) AS BIGINT) AS count_order,
       CAST(sum(l_quantity) AS DECIMAL(38,2)) AS sum_qty,
       CAST(sum(l_extendedprice) AS DOUBLE) / count(l_extendedprice) AS avg_price
FROM wh_lineitem
WHERE l_shipdate <= DATE '1998-09-02'
GROUP BY l_returnflag, l_linestatus
ORDER BY l_returnflag, l_linestatus
