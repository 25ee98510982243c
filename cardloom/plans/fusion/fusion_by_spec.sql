-- Each order line with its order, customer, part, supplier and both nations.
SELECT
    l_orderkey, l_linenumber, l_partkey, l_suppkey, l_extendedprice, o_orderdate, o_custkey, c_name,
    buyer.n_name AS customer_nation, p_name, s_name, seller.n_name AS supplier_nation
FROM lineitem
LEFT JOIN orders ON o_orderkey = l_orderkey
LEFT JOIN customer ON c_custkey = o_custkey
LEFT JOIN nation buyer ON buyer.n_nationkey = c_nationkey
LEFT JOIN part ON p_partkey = l_partkey
LEFT JOIN supplier ON s_suppkey = l_suppkey
LEFT JOIN nation seller ON seller.n_nationkey = s_nationkey
