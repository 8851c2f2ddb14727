SELECT r_name AS region, CAST(count(*) AS BIGINT) AS customer_count
FROM wh_region
JOIN wh_nation ON n_regionkey = r_regionkey
JOIN wh_customer ON c_nationkey = n_nationkey
GROUP BY r_name
ORDER BY customer_count DESC, region
