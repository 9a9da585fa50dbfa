"""Reference SQL for the reports in :mod:`retailflow.plans.insights`."""

from retailflow.functions.rounding import sql_money as money
from retailflow.functions.rounding import sql_round_decimal as rdec
from retailflow.plans.sales_sql import SILVER_CTE

SALES_DAILY_BY_SEGMENT_SQL = f"""WITH {SILVER_CTE}
SELECT date, customer_segment, {rdec(f"sum({money('total_revenue')})")} AS revenue, CAST(sum(units_sold) AS BIGINT) AS units
FROM silver GROUP BY date, customer_segment"""

MONTHLY_REVENUE_RESTATEMENTS_SQL = f"""WITH {SILVER_CTE},
s AS (SELECT *, _ingest_ts < CAST(date_trunc('month', date) + INTERVAL 1 MONTH + INTERVAL 7 DAY AS TIMESTAMP) AS in_time FROM silver),
g AS (SELECT year, month, product_category, round(sum({money('total_revenue')}) FILTER (in_time), 2) AS closed,
             round(sum({money('total_revenue')}), 2) AS current, count(*) FILTER (NOT in_time) AS late_rows
      FROM s GROUP BY year, month, product_category)
SELECT year, month, product_category, CAST(closed AS DOUBLE) AS closed_revenue, CAST(current AS DOUBLE) AS current_revenue,
       CAST(coalesce(current, 0) - coalesce(closed, 0) AS DOUBLE) AS change,
       CASE WHEN closed <> 0 THEN 100 * CAST(coalesce(current, 0) - coalesce(closed, 0) AS DOUBLE) / CAST(closed AS DOUBLE) END AS change_pct,
       late_rows FROM g"""

PRODUCT_REPLENISHMENT_CYCLE_SQL = """WITH latest AS (
  SELECT * FROM grocery_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY _ingest_ts DESC, _source_file DESC,
    user_id DESC NULLS LAST, eval_set DESC, order_number DESC, order_dow DESC NULLS LAST, order_hour_of_day DESC NULLS LAST,
    days_since_prior_order DESC NULLS LAST) = 1),
dated AS (SELECT user_id, order_id, order_number, sum(coalesce(days_since_prior_order, 0)) OVER
            (PARTITION BY user_id ORDER BY order_number, order_id ROWS UNBOUNDED PRECEDING) AS day
          FROM latest WHERE user_id IS NOT NULL),
lines AS (SELECT order_id, product_id FROM grocery_lines_prior UNION SELECT order_id, product_id FROM grocery_lines_train),
gaps AS (SELECT user_id, product_id, day - lag(day) OVER (PARTITION BY user_id, product_id ORDER BY order_number, order_id) AS gap
         FROM lines JOIN dated USING (order_id))
SELECT product_id, count(*) AS repeats, count(DISTINCT user_id) AS customers, sum(gap) / count(*) AS mean_gap,
       quantile_disc(gap, 0.5) AS median_gap
FROM gaps WHERE gap IS NOT NULL GROUP BY product_id"""
