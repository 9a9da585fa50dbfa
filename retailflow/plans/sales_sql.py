"""Reference SQL (DuckDB dialect) for the sales jobs, used to test them.

Each constant states what one job returns, over views named after the raw
tables.  Rounding uses the exact recipes of
:mod:`retailflow.functions.rounding`, so both engines give identical doubles.
"""

from retailflow.functions.rounding import sql_exact_ratio as ratio
from retailflow.functions.rounding import sql_money as money
from retailflow.functions.rounding import sql_round_decimal as rdec
from retailflow.functions.rounding import sql_round_double as rdbl
from retailflow.functions.scalar import sql_parse_sale_date

_KEY = "date, product_category, price, discount, customer_segment, marketing_spend, units_sold"

TYPED_SALES = f"""
  SELECT date AS raw_date, {sql_parse_sale_date('date')} AS date, product_category, price, discount,
         customer_segment, marketing_spend, units_sold, _ingest_ts, _source_file
  FROM shop_sales"""

REJECTION_REASON = """CASE WHEN date IS NULL THEN 'bad_date'
       WHEN price IS NULL THEN 'null_price'
       WHEN units_sold IS NULL THEN 'null_units'
       WHEN product_category IS NULL THEN 'null_category'
       WHEN NOT (price > 0) THEN 'price_not_positive'
       WHEN NOT (units_sold > 0) THEN 'units_not_positive' END"""

SILVER_CTE = f"""
silver AS (
  SELECT {_KEY},
         {rdbl('price * units_sold * (1 - discount / 100)')} AS total_revenue,
         CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
         _ingest_ts, _source_file
  FROM ({TYPED_SALES}) t
  WHERE {REJECTION_REASON} IS NULL
  QUALIFY row_number() OVER (PARTITION BY {_KEY} ORDER BY _ingest_ts, _source_file) = 1
)"""

SILVER_SALES_SQL = f"WITH {SILVER_CTE} SELECT * FROM silver"

MONTHLY_CTE = f"""
monthly AS (
  SELECT year, month, product_category,
         {rdec(f"sum({money('total_revenue')})")} AS total_revenue,
         CAST(sum(units_sold) AS BIGINT) AS total_units,
         {ratio(f"sum({money('price')})", 'count(price)')} AS avg_price,
         {ratio(f"sum({money('discount')})", 'count(discount)')} AS avg_discount_pct,
         {rdec(f"sum({money('marketing_spend')})")} AS total_marketing_spend,
         {ratio(f"sum({money('total_revenue')})", 'sum(units_sold)')} AS revenue_per_unit
  FROM silver GROUP BY year, month, product_category
)"""

MONTHLY_BY_CATEGORY_SQL = f"""WITH {SILVER_CTE}, {MONTHLY_CTE}
SELECT *, current_timestamp AS _gold_ts FROM monthly ORDER BY year, month, total_revenue DESC"""

_SEGMENT_CTE = f"""
segment AS (
  SELECT customer_segment, product_category,
         {rdec(f"sum({money('total_revenue')})")} AS total_revenue,
         CAST(sum(units_sold) AS BIGINT) AS total_units,
         count(*) AS num_transactions,
         {ratio(f"sum({money('discount')})", 'count(discount)')} AS avg_discount_pct,
         {ratio(f"sum({money('total_revenue')})", 'count(*)')} AS avg_ticket
  FROM silver GROUP BY customer_segment, product_category
)"""

SEGMENT_BY_CATEGORY_SQL = f"""WITH {SILVER_CTE}, {_SEGMENT_CTE}
SELECT *, current_timestamp AS _gold_ts FROM segment ORDER BY total_revenue DESC"""

TOP_MONTH_CATEGORY_ROWS_SQL = f"""WITH {SILVER_CTE}, {MONTHLY_CTE}
SELECT * FROM monthly ORDER BY total_revenue DESC NULLS LAST, year, month, product_category LIMIT 5"""

MART_REVENUE_RECONCILIATION_SQL = f"""WITH {SILVER_CTE}, {MONTHLY_CTE}, {_SEGMENT_CTE}
SELECT 'silver' AS source, {rdec(f"sum({money('total_revenue')})")} AS revenue,
       CAST(sum(units_sold) AS BIGINT) AS units, count(*) AS groups FROM silver
UNION ALL
SELECT 'monthly', {rdec(f"sum({money('total_revenue')})")}, CAST(sum(total_units) AS BIGINT), count(*) FROM monthly
UNION ALL
SELECT 'segment', {rdec(f"sum({money('total_revenue')})")}, CAST(sum(total_units) AS BIGINT), count(*) FROM segment"""

COMPARE_LAYERS_SQL = f"""WITH {SILVER_CTE},
c AS (SELECT (SELECT count(*) FROM shop_sales) AS b, (SELECT count(*) FROM silver) AS a)
SELECT 'sales' AS table_name, b AS before, a AS after, b - a AS diff,
       coalesce({ratio('b - a', 'b', 100)}, 0.0) AS pct_removed FROM c"""

_JUDGED = f"SELECT *, {REJECTION_REASON} AS reason FROM ({TYPED_SALES}) t"

SALES_QUARANTINE_SQL = f"""WITH judged AS ({_JUDGED}),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY {_KEY} ORDER BY _ingest_ts, _source_file, raw_date) AS rn
  FROM judged WHERE reason IS NULL
)
SELECT raw_date AS date, product_category, price, discount, customer_segment, marketing_spend, units_sold,
       _ingest_ts, _source_file, reason FROM judged WHERE reason IS NOT NULL
UNION ALL
SELECT raw_date, product_category, price, discount, customer_segment, marketing_spend, units_sold,
       _ingest_ts, _source_file, 'duplicate' FROM ranked WHERE rn > 1"""

_DAY_FIRST = r"regexp_replace(trim(raw_date, ' '), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', '\3-\2-\1')"
_REPAIRED_DATE = rf"regexp_replace({_DAY_FIRST}, '^([0-9]{{4}})/([0-9]{{1,2}})/([0-9]{{1,2}})$', '\1-\2-\3')"

SALES_QUARANTINE_RELOAD_SQL = f"""WITH {SILVER_CTE}, repaired AS (
  SELECT * REPLACE ({sql_parse_sale_date(_REPAIRED_DATE)} AS date) FROM ({TYPED_SALES}) t WHERE date IS NULL
), loaded AS (
  SELECT {_KEY}, _ingest_ts, _source_file FROM repaired WHERE {REJECTION_REASON} IS NULL
  QUALIFY row_number() OVER (PARTITION BY {_KEY} ORDER BY _ingest_ts, _source_file) = 1
)
SELECT {_KEY}, {rdbl('price * units_sold * (1 - discount / 100)')} AS total_revenue,
       CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month, _ingest_ts, _source_file
FROM loaded l WHERE NOT EXISTS (
  SELECT 1 FROM silver s WHERE (s.date, s.price, s.units_sold, s.product_category) = (l.date, l.price, l.units_sold, l.product_category)
  AND s.discount IS NOT DISTINCT FROM l.discount AND s.customer_segment IS NOT DISTINCT FROM l.customer_segment
  AND s.marketing_spend IS NOT DISTINCT FROM l.marketing_spend
)"""

SALES_REJECTION_BREAKDOWN_SQL = f"""WITH {SILVER_CTE}, judged AS ({_JUDGED}),
counts AS (
  SELECT reason, count(*) AS rows FROM judged WHERE reason IS NOT NULL GROUP BY reason
  UNION ALL
  SELECT 'duplicate', (SELECT count(*) FROM judged WHERE reason IS NULL) - (SELECT count(*) FROM silver)
  UNION ALL
  SELECT 'kept', (SELECT count(*) FROM silver)
)
SELECT reason, CAST(rows AS BIGINT) AS rows, {ratio('rows', '(SELECT count(*) FROM shop_sales)', 100)} AS pct
FROM counts WHERE rows > 0 OR reason = 'kept'"""

REDELIVERED_SALES_REPORT_SQL = f"""
SELECT {_KEY}, count(*) AS copies, count(DISTINCT _source_file) AS files,
       min(_ingest_ts) AS first_ingest_ts, max(_ingest_ts) AS last_ingest_ts
FROM shop_sales GROUP BY {_KEY} HAVING count(*) > 1"""

LATE_SALES_REPORT_SQL = f"""WITH t AS (
  SELECT {sql_parse_sale_date('date')} AS d, _ingest_ts, _source_file FROM shop_sales
), l AS (
  SELECT _source_file, _ingest_ts,
         CAST(date_diff('day', d, CAST(timezone('UTC', _ingest_ts) AS DATE)) AS INTEGER) AS lag
  FROM t WHERE d IS NOT NULL
)
SELECT _source_file, max(_ingest_ts) AS ingest_ts, count(*) AS rows,
       count(*) FILTER (WHERE lag > 7) AS late_rows, max(lag) AS max_lag_days,
       count(*) FILTER (WHERE lag < 0) AS future_rows
FROM l GROUP BY _source_file"""

_CAT_MONTH_CTE = f"""
cm AS (SELECT year, month, product_category, sum({money('total_revenue')}) AS rev
       FROM silver GROUP BY year, month, product_category)"""

TOP_CATEGORY_PER_MONTH_SQL = f"""WITH {SILVER_CTE}, {_CAT_MONTH_CTE},
r AS (
  SELECT *, sum(rev) OVER (PARTITION BY year, month) AS month_rev,
         row_number() OVER (PARTITION BY year, month ORDER BY rev DESC NULLS LAST, product_category) AS rn
  FROM cm
)
SELECT year, month, product_category, {rdec('rev')} AS revenue, {ratio('rev', 'month_rev', 100)} AS share_pct
FROM r WHERE rn = 1"""

CATEGORY_MONTH_OVER_MONTH_SQL = f"""WITH {SILVER_CTE}, {_CAT_MONTH_CTE},
ix AS (SELECT *, year * 12 + month - 1 AS idx FROM cm)
SELECT a.product_category, a.year, a.month, {rdec('a.rev')} AS revenue, {rdec('p.rev')} AS prev_revenue,
       {ratio('a.rev - p.rev', 'p.rev', 100)} AS growth_pct
FROM ix a LEFT JOIN ix p ON a.product_category = p.product_category AND a.idx = p.idx + 1"""

MARKETING_EFFICIENCY_BY_CATEGORY_SQL = f"""WITH {SILVER_CTE},
g AS (SELECT year, product_category, sum({money('total_revenue')}) AS rev, sum({money('marketing_spend')}) AS spend
      FROM silver GROUP BY year, product_category)
SELECT year, product_category, {rdec('rev')} AS revenue, {rdec('spend')} AS marketing_spend,
       {ratio('rev', 'spend')} AS revenue_per_spend FROM g"""

DISCOUNT_BAND_REVENUE_SQL = f"""WITH {SILVER_CTE},
b AS (
  SELECT CASE WHEN discount IS NULL THEN 'missing' WHEN discount < 0 THEN 'negative'
              WHEN discount = 0 THEN 'none' WHEN discount <= 10 THEN '0-10' WHEN discount <= 20 THEN '10-20'
              WHEN discount <= 30 THEN '20-30' WHEN discount <= 50 THEN '30-50'
              WHEN discount <= 100 THEN '50-100' ELSE 'over_100' END AS band, *
  FROM silver
), g AS (SELECT band, count(*) AS rows, CAST(sum(units_sold) AS BIGINT) AS units,
                sum({money('total_revenue')}) AS rev FROM b GROUP BY band)
SELECT band, rows, units, {rdec('rev')} AS revenue, {ratio('units', 'rows')} AS avg_units FROM g"""

SEGMENT_SHARE_OF_REVENUE_SQL = f"""WITH {SILVER_CTE},
g AS (SELECT year, customer_segment, sum({money('total_revenue')}) AS rev FROM silver GROUP BY year, customer_segment),
y AS (SELECT year, sum(rev) AS year_rev FROM g GROUP BY year)
SELECT g.year, customer_segment, {rdec('rev')} AS revenue, {ratio('rev', 'year_rev', 100)} AS share_pct
FROM g JOIN y ON g.year = y.year"""

DAILY_REVENUE_MOVING_AVERAGE_SQL = f"""WITH {SILVER_CTE},
d AS (SELECT date, count(*) AS rows, sum({money('total_revenue')}) AS rev FROM silver GROUP BY date),
cal AS (SELECT CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date,
               min(date) AS lo FROM d),
f AS (SELECT cal.date, cal.lo, coalesce(d.rows, 0) AS rows, coalesce(d.rev, CAST(0 AS DECIMAL(38,6))) AS rev
      FROM cal LEFT JOIN d ON cal.date = d.date),
w AS (SELECT a.date, a.lo, a.rows, a.rev, sum(b.rev) AS win_rev
      FROM f a JOIN f b ON b.date BETWEEN a.date - 6 AND a.date GROUP BY a.date, a.lo, a.rows, a.rev)
SELECT date, CAST(rows AS BIGINT) AS rows, {rdec('rev')} AS revenue,
       {ratio('win_rev', 'least(7, date_diff(\'day\', lo, date) + 1)')} AS avg_7d FROM w"""

CATEGORY_NAME_VARIANTS_SQL = """WITH s AS (
  SELECT lower(regexp_replace(product_category, '^\\s+|\\s+$', '', 'g')) AS normalized, product_category AS cat,
         count(*) AS n
  FROM shop_sales WHERE product_category IS NOT NULL GROUP BY 1, 2
)
SELECT normalized, count(*) AS variants, CAST(sum(n) AS BIGINT) AS rows,
       arg_min(cat, (-n, cat)) AS top_spelling
FROM s GROUP BY normalized"""

SALES_ROLLUP_SQL = f"""WITH {SILVER_CTE},
r AS (
  SELECT grouping(year, product_category, customer_segment) AS gid, year, product_category, customer_segment,
         count(*) AS rows, CAST(sum(units_sold) AS BIGINT) AS units, sum({money('total_revenue')}) AS rev
  FROM silver GROUP BY ROLLUP (year, product_category, customer_segment)
)
SELECT CAST(CASE gid WHEN 0 THEN 0 WHEN 1 THEN 1 WHEN 3 THEN 2 ELSE 3 END AS INTEGER) AS level,
       year, product_category, customer_segment, rows, units, {rdec('rev')} AS revenue FROM r"""

PRICE_PERCENTILES_BY_CATEGORY_SQL = f"""WITH {SILVER_CTE},
r AS (SELECT product_category, price,
             row_number() OVER (PARTITION BY product_category ORDER BY price) AS pos,
             count(*) OVER (PARTITION BY product_category) AS n FROM silver)
SELECT product_category, n AS rows,
       min(price) FILTER (WHERE pos = CAST(ceil(n * 25 / 100.0) AS BIGINT)) AS p25,
       min(price) FILTER (WHERE pos = CAST(ceil(n * 50 / 100.0) AS BIGINT)) AS p50,
       min(price) FILTER (WHERE pos = CAST(ceil(n * 75 / 100.0) AS BIGINT)) AS p75,
       max(price) AS max_price
FROM r GROUP BY product_category, n"""

SILVER_SALES_PARTITIONED_WRITE_SQL = f"""WITH {SILVER_CTE}
SELECT year, month, count(*) AS rows, {rdec(f"sum({money('total_revenue')})")} AS total_revenue
FROM silver GROUP BY year, month"""
