SELECT p_partkey AS part_key, p_name AS part, s_suppkey AS supplier_key, s_name AS supplier
FROM part JOIN lineitem ON l_partkey = p_partkey JOIN supplier ON s_suppkey = l_suppkey
QUALIFY row_number() OVER (PARTITION BY p_partkey ORDER BY s_suppkey) = 1
