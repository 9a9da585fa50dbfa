"""Reference SQL (DuckDB dialect) for the cross-table reports."""

from retailflow.functions.rounding import sql_exact_ratio as ratio
from retailflow.functions.rounding import sql_money as money
from retailflow.functions.rounding import sql_round_decimal as rdec
from retailflow.plans.baskets_sql import FACT_CTE
from retailflow.plans.sales_sql import SILVER_CTE

LAYER_QUALITY_REPORT_SQL = f"""WITH {SILVER_CTE}, {FACT_CTE},
c AS (
  SELECT 'sales' AS table_name, (SELECT count(*) FROM shop_sales) AS before, (SELECT count(*) FROM silver) AS after
  UNION ALL
  SELECT 'order_lines', (SELECT count(*) FROM grocery_lines_prior) + (SELECT count(*) FROM grocery_lines_train),
         (SELECT count(*) FROM fact)
)
SELECT table_name, before, after, before - after AS diff,
       coalesce({ratio('before - after', 'before', 100)}, 0.0) AS pct_removed FROM c"""

SALES_BY_WEEKDAY_SQL = f"""WITH {SILVER_CTE},
g AS (SELECT CAST(dayofweek(date) AS INTEGER) AS weekday, count(*) AS rows, CAST(sum(units_sold) AS BIGINT) AS units,
             sum({money('total_revenue')}) AS rev FROM silver GROUP BY 1)
SELECT weekday, CASE weekday WHEN 0 THEN 'Sunday' WHEN 1 THEN 'Monday' WHEN 2 THEN 'Tuesday' WHEN 3 THEN 'Wednesday'
       WHEN 4 THEN 'Thursday' WHEN 5 THEN 'Friday' WHEN 6 THEN 'Saturday' END AS day_name,
       rows, units, {rdec('rev')} AS revenue, {ratio('rev', 'rows')} AS avg_ticket FROM g"""

AISLE_ORDER_PENETRATION_SQL = f"""WITH {FACT_CTE},
p AS (SELECT department, aisle, count(DISTINCT order_id) AS orders FROM fact GROUP BY department, aisle)
SELECT department, aisle, orders, {ratio('orders', '(SELECT count(DISTINCT order_id) FROM fact)', 100)} AS share_pct FROM p"""
