-- Each customer's latest valid order.
SELECT o_custkey, o_orderkey, left(o_orderstatus, 10) AS o_orderstatus, o_totalprice,
    left(o_orderpriority, 10) AS o_orderpriority
FROM orders o
WHERE o_custkey IS NOT NULL AND o_totalprice IS NOT NULL AND o.o_orderstatus <> ''
    AND NOT contains(o.o_orderstatus || o.o_orderpriority, chr(0))
    AND length(rtrim(o.o_orderstatus, ' ')) <= 10 AND length(rtrim(o.o_orderpriority, ' ')) <= 10
QUALIFY row_number() OVER (PARTITION BY o_custkey ORDER BY o_orderkey DESC) = 1
