"""Reference SQL (DuckDB dialect) for product pair support, used to test it."""

from retailflow.plans.baskets_sql import FACT_CTE

PRODUCT_PAIR_SUPPORT_SQL = f"""WITH {FACT_CTE},
b AS (SELECT DISTINCT order_id, product_id FROM fact),
n AS (SELECT count(DISTINCT order_id) AS n FROM b),
s AS (SELECT product_id, count(*) AS c FROM b GROUP BY product_id),
p AS (SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS pair_orders
      FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id GROUP BY 1, 2)
SELECT product_a, product_b, pair_orders, pair_orders / n.n AS support, pair_orders / sa.c AS confidence_ab,
       pair_orders / sb.c AS confidence_ba, pair_orders * n.n / (sa.c * sb.c) AS lift
FROM p JOIN s sa ON p.product_a = sa.product_id JOIN s sb ON p.product_b = sb.product_id CROSS JOIN n
WHERE pair_orders >= 0.001 * n.n"""
