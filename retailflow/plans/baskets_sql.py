"""Reference SQL (DuckDB dialect) for the basket jobs, used to test them."""

from retailflow.functions.rounding import sql_exact_ratio as ratio
from retailflow.functions.rounding import sql_money as money

_LINES = """
lines AS (
  SELECT order_id, product_id, add_to_cart_order, reordered, 0 AS src FROM grocery_lines_prior
  UNION ALL
  SELECT order_id, product_id, add_to_cart_order, reordered, 1 AS src FROM grocery_lines_train
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY order_id, product_id
                               ORDER BY src, add_to_cart_order NULLS LAST, reordered NULLS LAST) AS rn
  FROM lines
)"""

FACT_CTE = f"""{_LINES},
fact AS (
  SELECT l.order_id, o.user_id, l.product_id, p.product_name, p.department_id, d.department,
         p.aisle_id, a.aisle, l.add_to_cart_order, l.reordered, o.order_number, o.order_dow,
         o.order_hour_of_day, coalesce(o.days_since_prior_order, 0.0) AS days_since_prior_order, o.eval_set
  FROM (SELECT * FROM ranked WHERE rn = 1) l
  JOIN grocery_orders o ON l.order_id = o.order_id
  JOIN grocery_products p ON l.product_id = p.product_id
  LEFT JOIN grocery_aisles a ON p.aisle_id = a.aisle_id
  LEFT JOIN grocery_departments d ON p.department_id = d.department_id
  WHERE o.user_id IS NOT NULL
)"""

_DAY = """CASE order_dow WHEN 0 THEN 'Sunday' WHEN 1 THEN 'Monday' WHEN 2 THEN 'Tuesday' WHEN 3 THEN 'Wednesday'
       WHEN 4 THEN 'Thursday' WHEN 5 THEN 'Friday' WHEN 6 THEN 'Saturday' END"""

SILVER_ORDER_LINES_SQL = f"WITH {FACT_CTE} SELECT *, current_timestamp AS _silver_ts FROM fact"

TOP_PRODUCTS_SQL = f"""WITH {FACT_CTE},
g AS (SELECT product_id, product_name, department, aisle, count(*) AS times_ordered,
             CAST(sum(reordered) AS BIGINT) AS times_reordered, count(DISTINCT user_id) AS unique_customers
      FROM fact GROUP BY ALL)
SELECT *, {ratio('times_reordered', 'times_ordered', 100)} AS reorder_rate_pct, current_timestamp AS _gold_ts
FROM g ORDER BY times_ordered DESC, product_id NULLS FIRST, product_name NULLS FIRST,
         department NULLS FIRST, aisle NULLS FIRST LIMIT 20"""

_FIRSTS = """
firsts AS (
  SELECT * FROM fact QUALIFY row_number() OVER (
    PARTITION BY order_id ORDER BY add_to_cart_order NULLS LAST, product_id NULLS LAST, order_dow NULLS LAST,
                                   order_hour_of_day NULLS LAST, department NULLS LAST) = 1
),
by_cell AS (
  SELECT order_dow, order_hour_of_day, count(*) AS num_orders, count(DISTINCT department) AS unique_departments
  FROM firsts GROUP BY order_dow, order_hour_of_day
)"""

ORDERS_BY_DOW_HOUR_SQL = f"""WITH {FACT_CTE}, {_FIRSTS}
SELECT order_dow, {_DAY} AS day_name, order_hour_of_day, num_orders, unique_departments,
       current_timestamp AS _gold_ts
FROM by_cell ORDER BY order_dow, order_hour_of_day"""

ORDERS_BY_DOW_HOUR_ALL_LINES_SQL = f"""WITH {FACT_CTE}
SELECT order_dow, {_DAY} AS day_name, order_hour_of_day, count(DISTINCT order_id) AS num_orders,
       count(DISTINCT department) AS unique_departments
FROM fact GROUP BY order_dow, order_hour_of_day ORDER BY order_dow, order_hour_of_day"""

ORDER_HEATMAP_SQL = f"""WITH {FACT_CTE}, {_FIRSTS}
SELECT order_dow, {_DAY} AS day_name,
       {', '.join(f"CAST(coalesce(sum(num_orders) FILTER (WHERE order_hour_of_day = {h}), 0) AS BIGINT) AS h{h:02d}" for h in range(24))}
FROM by_cell GROUP BY order_dow ORDER BY order_dow NULLS FIRST"""

RECONCILE_SOURCES_SQL = f"""WITH {FACT_CTE},
c AS (SELECT (SELECT count(*) FROM grocery_lines_prior) + (SELECT count(*) FROM grocery_lines_train) AS inputs,
             (SELECT count(*) FROM fact) AS output)
SELECT inputs, output, inputs - output AS diff FROM c"""

_JUDGED = f"""{_LINES},
ord AS (SELECT order_id, bool_or(user_id IS NOT NULL) AS has_user FROM grocery_orders GROUP BY order_id),
prod AS (SELECT DISTINCT product_id FROM grocery_products),
judged AS (
  SELECT r.*, CASE WHEN o.has_user IS NULL THEN 'missing_order' WHEN p.product_id IS NULL THEN 'missing_product'
                   WHEN NOT o.has_user THEN 'null_user' END AS reason
  FROM (SELECT * FROM ranked WHERE rn = 1) r
  LEFT JOIN ord o ON r.order_id = o.order_id LEFT JOIN prod p ON r.product_id = p.product_id
)"""

ORDER_LINES_QUARANTINE_SQL = f"""WITH {_JUDGED}
SELECT CASE src WHEN 0 THEN 'prior' ELSE 'train' END AS source, order_id, product_id, add_to_cart_order,
       reordered, 'duplicate_key' AS reason FROM ranked WHERE rn > 1
UNION ALL
SELECT CASE src WHEN 0 THEN 'prior' ELSE 'train' END, order_id, product_id, add_to_cart_order, reordered, reason
FROM judged WHERE reason IS NOT NULL"""

ROW_LOSS_BREAKDOWN_SQL = f"""WITH {_JUDGED},
c AS (SELECT (SELECT count(*) FROM lines) AS input_lines, (SELECT count(*) FROM judged) AS keys,
             (SELECT count(*) FROM judged WHERE reason = 'missing_order') AS missing_order,
             (SELECT count(*) FROM judged WHERE reason = 'missing_product') AS missing_product,
             (SELECT count(*) FROM judged WHERE reason = 'null_user') AS null_user)
SELECT input_lines, input_lines - keys AS duplicate_key, missing_order, missing_product, null_user,
       keys - missing_order - missing_product - null_user AS surviving_lines FROM c"""

_RATE = ratio("sum(reordered)", "count(reordered)", 100)

REORDER_RATE_BY_DEPARTMENT_SQL = f"""WITH {FACT_CTE}
SELECT department, count(*) AS lines, CAST(sum(reordered) AS BIGINT) AS reordered,
       count(DISTINCT product_id) AS products, {_RATE} AS reorder_rate_pct
FROM fact GROUP BY department"""

REORDER_RATE_BY_AISLE_SQL = f"""WITH {FACT_CTE}
SELECT department, aisle, count(*) AS lines, CAST(sum(reordered) AS BIGINT) AS reordered,
       {_RATE} AS reorder_rate_pct, count(DISTINCT user_id) AS users
FROM fact GROUP BY department, aisle"""

BASKET_SIZE_DISTRIBUTION_SQL = f"""WITH {FACT_CTE},
s AS (SELECT order_id, CAST(count(DISTINCT product_id) AS INTEGER) AS basket_size FROM fact GROUP BY order_id),
d AS (SELECT basket_size, count(*) AS orders FROM s GROUP BY basket_size)
SELECT basket_size, orders, {ratio('orders', '(SELECT count(*) FROM s)', 100)} AS share_pct FROM d"""

ADD_TO_CART_POSITION_BY_PRODUCT_SQL = f"""WITH {FACT_CTE}
SELECT product_id, count(*) AS lines,
       {ratio('sum(add_to_cart_order)', 'count(add_to_cart_order)')} AS avg_position,
       {ratio('count(*) FILTER (WHERE add_to_cart_order = 1)', 'count(add_to_cart_order)', 100)} AS first_in_cart_pct
FROM fact GROUP BY product_id"""

USER_ORDER_SUMMARY_SQL = f"""WITH {FACT_CTE},
u AS (SELECT user_id, count(DISTINCT order_id) AS orders, count(*) AS lines, count(DISTINCT product_id) AS products,
             {ratio('sum(reordered)', 'count(reordered)')} AS reorder_ratio FROM fact GROUP BY user_id),
g AS (SELECT user_id, {ratio(f"sum({money('days_since_prior_order')})", 'count(days_since_prior_order)')} AS avg_days_between
      FROM (SELECT DISTINCT user_id, order_id, days_since_prior_order FROM fact WHERE order_number > 1) x
      GROUP BY user_id)
SELECT u.*, g.avg_days_between FROM u LEFT JOIN g ON u.user_id = g.user_id"""

DEPARTMENT_DEMAND_BY_HOUR_SQL = f"""WITH {FACT_CTE},
c AS (SELECT order_hour_of_day, department, count(*) AS lines, count(DISTINCT order_id) AS orders
      FROM fact GROUP BY order_hour_of_day, department)
SELECT *, {ratio('lines', 'sum(lines) OVER (PARTITION BY order_hour_of_day)', 100)} AS share_pct FROM c"""

USER_PRODUCT_HISTORY_SQL = f"""WITH {FACT_CTE},
p AS (SELECT * FROM fact WHERE eval_set = 'prior'),
up AS (SELECT user_id, product_id, count(DISTINCT order_id) AS orders, min(order_number) AS first_order_number,
              max(order_number) AS last_order_number,
              {ratio('sum(add_to_cart_order)', 'count(add_to_cart_order)')} AS avg_position
       FROM p GROUP BY user_id, product_id),
u AS (SELECT user_id, count(DISTINCT order_id) AS user_orders FROM p GROUP BY user_id)
SELECT up.user_id, product_id, orders, first_order_number, last_order_number, user_orders,
       {ratio('orders', 'user_orders')} AS order_share, avg_position
FROM up JOIN u ON up.user_id = u.user_id"""

REORDER_RATE_BY_ORDER_NUMBER_SQL = f"""WITH {FACT_CTE}
SELECT order_number, count(DISTINCT order_id) AS orders, count(*) AS lines, {_RATE} AS reorder_rate_pct
FROM fact GROUP BY order_number"""

DEPARTMENT_AISLE_ROLLUP_SQL = f"""WITH {FACT_CTE}
SELECT CAST(CASE grouping(department, aisle) WHEN 0 THEN 0 WHEN 1 THEN 1 ELSE 2 END AS INTEGER) AS level,
       department, aisle, count(*) AS lines, count(DISTINCT order_id) AS orders,
       count(DISTINCT product_id) AS products
FROM fact GROUP BY ROLLUP (department, aisle)"""

PRODUCT_KEY_SKEW_SQL = """WITH l AS (SELECT product_id FROM grocery_lines_prior UNION ALL SELECT product_id FROM grocery_lines_train),
c AS (SELECT product_id, count(*) AS lines FROM l GROUP BY product_id)
SELECT CAST(row_number() OVER (ORDER BY lines DESC, product_id NULLS FIRST) AS INTEGER) AS rank, product_id, lines,
       lines / (SELECT count(*) FROM l) AS share
FROM c ORDER BY lines DESC, product_id NULLS FIRST LIMIT 10"""

APPROX_HEAVY_HITTER_PRODUCTS_SQL = """WITH l AS (SELECT product_id FROM grocery_lines_prior UNION ALL SELECT product_id FROM grocery_lines_train),
c AS (SELECT product_id, count(*) AS lines_estimate FROM l GROUP BY product_id)
SELECT * FROM c WHERE lines_estimate >= (SELECT count(*) FROM l) * 0.01"""

EVAL_SET_SUMMARY_SQL = """WITH s AS (SELECT DISTINCT order_id, eval_set FROM grocery_orders),
pl AS (SELECT s.eval_set, count(*) AS n FROM grocery_lines_prior l JOIN s ON l.order_id = s.order_id GROUP BY s.eval_set),
tl AS (SELECT s.eval_set, count(*) AS n FROM grocery_lines_train l JOIN s ON l.order_id = s.order_id GROUP BY s.eval_set),
o AS (SELECT eval_set, count(DISTINCT order_id) AS orders, count(DISTINCT user_id) AS users FROM grocery_orders GROUP BY eval_set)
SELECT o.eval_set, orders, users, CAST(coalesce(pl.n, 0) AS BIGINT) AS prior_lines,
       CAST(coalesce(tl.n, 0) AS BIGINT) AS train_lines
FROM o LEFT JOIN pl ON o.eval_set IS NOT DISTINCT FROM pl.eval_set
       LEFT JOIN tl ON o.eval_set IS NOT DISTINCT FROM tl.eval_set"""

DIMENSION_KEY_CONFLICTS_SQL = """
SELECT 'grocery_orders' AS table_name, order_id AS key_value, count(*) AS copies,
       count(DISTINCT (user_id, eval_set, order_number, order_dow, order_hour_of_day, days_since_prior_order)) AS variants
FROM grocery_orders WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1
UNION ALL
SELECT 'grocery_products', product_id, count(*), count(DISTINCT (product_name, aisle_id, department_id))
FROM grocery_products WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) > 1
UNION ALL
SELECT 'grocery_aisles', aisle_id, count(*), count(DISTINCT (aisle,))
FROM grocery_aisles WHERE aisle_id IS NOT NULL GROUP BY aisle_id HAVING count(*) > 1
UNION ALL
SELECT 'grocery_departments', department_id, count(*), count(DISTINCT (department,))
FROM grocery_departments WHERE department_id IS NOT NULL GROUP BY department_id HAVING count(*) > 1"""

UNMATCHED_DIMENSION_REPORT_SQL = """WITH l AS (SELECT product_id FROM grocery_lines_prior UNION ALL SELECT product_id FROM grocery_lines_train),
n AS (SELECT product_id, count(*) AS n FROM l GROUP BY product_id),
ua AS (SELECT p.* FROM grocery_products p WHERE NOT EXISTS (SELECT 1 FROM grocery_aisles a WHERE a.aisle_id = p.aisle_id)),
ud AS (SELECT p.* FROM grocery_products p
       WHERE NOT EXISTS (SELECT 1 FROM grocery_departments d WHERE d.department_id = p.department_id))
SELECT 'aisle' AS dimension, aisle_id AS ref_id, count(*) AS products, CAST(coalesce(sum(n.n), 0) AS BIGINT) AS lines
FROM ua LEFT JOIN n ON ua.product_id = n.product_id GROUP BY aisle_id
UNION ALL
SELECT 'department', department_id, count(*), CAST(coalesce(sum(n.n), 0) AS BIGINT)
FROM ud LEFT JOIN n ON ud.product_id = n.product_id GROUP BY department_id"""
