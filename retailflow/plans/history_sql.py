"""Reference SQL (DuckDB dialect) for current-state, history and merge jobs."""

from retailflow.functions.rounding import sql_exact_ratio as ratio
from retailflow.plans.sales_sql import SILVER_SALES_SQL

_LATEST_ORDERS = """
SELECT * FROM grocery_orders
QUALIFY row_number() OVER (
  PARTITION BY order_id
  ORDER BY _ingest_ts DESC, _source_file DESC, user_id DESC NULLS LAST, eval_set DESC NULLS LAST,
           order_number DESC NULLS LAST, order_dow DESC NULLS LAST, order_hour_of_day DESC NULLS LAST,
           days_since_prior_order DESC NULLS LAST) = 1"""

ORDERS_LATEST_UPSERT_SQL = _LATEST_ORDERS

PRODUCTS_LATEST_UPSERT_SQL = """
SELECT * FROM grocery_products
QUALIFY row_number() OVER (
  PARTITION BY product_id
  ORDER BY _ingest_ts DESC, _source_file DESC, product_name DESC NULLS LAST, aisle_id DESC NULLS LAST,
           department_id DESC NULLS LAST) = 1"""

PRODUCT_NAME_HISTORY_SQL = """WITH v AS (
  SELECT product_id, product_name, aisle_id, department_id, min(_ingest_ts) AS valid_from
  FROM grocery_products GROUP BY ALL
)
SELECT *, lead(valid_from) OVER w AS valid_to, lead(valid_from) OVER w IS NULL AS is_current
FROM v WINDOW w AS (PARTITION BY product_id ORDER BY valid_from, product_name NULLS FIRST,
                    aisle_id NULLS FIRST, department_id NULLS FIRST)"""

DAYS_BETWEEN_ORDERS_HISTOGRAM_SQL = f"""WITH cur AS ({_LATEST_ORDERS}),
h AS (SELECT days_since_prior_order, count(*) AS orders FROM cur GROUP BY days_since_prior_order)
SELECT *, {ratio('orders', '(SELECT count(*) FROM cur)', 100)} AS share_pct FROM h"""

SALES_INCREMENTAL_MERGE_SQL = SILVER_SALES_SQL

ORDER_LINES_PRODUCT_AS_OF_SQL = f"""WITH history AS ({PRODUCT_NAME_HISTORY_SQL}),
lines AS (
  SELECT order_id, product_id, add_to_cart_order, reordered, _ingest_ts FROM grocery_lines_prior
  UNION ALL BY NAME SELECT order_id, product_id, add_to_cart_order, reordered, _ingest_ts FROM grocery_lines_train
)
SELECT l.*, h.product_name, h.aisle_id, h.department_id, h.valid_from
FROM lines l LEFT JOIN history h
  ON h.product_id = l.product_id AND h.valid_from <= l._ingest_ts AND (h.valid_to IS NULL OR h.valid_to > l._ingest_ts)"""
