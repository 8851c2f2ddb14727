SELECT p_partkey, 'p_name' AS column_name, p_name AS column_value FROM wh_part
UNION ALL SELECT p_partkey, 'p_mfgr', p_mfgr FROM wh_part
UNION ALL SELECT p_partkey, 'p_brand', p_brand FROM wh_part
UNION ALL SELECT p_partkey, 'p_type', p_type FROM wh_part
UNION ALL SELECT p_partkey, 'p_size', CAST(p_size AS VARCHAR) FROM wh_part
UNION ALL SELECT p_partkey, 'p_container', p_container FROM wh_part
UNION ALL SELECT p_partkey, 'p_retailprice', CAST(p_retailprice AS VARCHAR) FROM wh_part
UNION ALL SELECT p_partkey, 'p_comment', p_comment FROM wh_part
