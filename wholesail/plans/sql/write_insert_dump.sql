SELECT s_suppkey,
       'INSERT INTO SUPPLIER (S_SUPPKEY, S_NAME, S_ADDRESS, S_NATIONKEY, S_PHONE, S_ACCTBAL, S_COMMENT) VALUES ('
       || coalesce(CAST(s_suppkey AS VARCHAR), 'NULL') || ', '
       || coalesce('''' || replace(s_name, '''', '''''') || '''', 'NULL') || ', '
       || coalesce('''' || replace(s_address, '''', '''''') || '''', 'NULL') || ', '
       || coalesce(CAST(s_nationkey AS VARCHAR), 'NULL') || ', '
       || coalesce('''' || replace(s_phone, '''', '''''') || '''', 'NULL') || ', '
       || coalesce(CAST(s_acctbal AS VARCHAR), 'NULL') || ', '
       || coalesce('''' || replace(s_comment, '''', '''''') || '''', 'NULL') || ');' AS statement
FROM wh_supplier
