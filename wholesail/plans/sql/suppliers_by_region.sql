SELECT r_name, CAST(count(*) AS BIGINT) AS supplier_count
FROM wh_region
JOIN wh_nation ON n_regionkey = r_regionkey
JOIN wh_supplier ON s_nationkey = n_nationkey
GROUP BY r_name
ORDER BY supplier_count DESC, r_name
