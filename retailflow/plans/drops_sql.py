"""Reference SQL (DuckDB dialect) for the checks on newly delivered sales files."""

SALES_DATE_FORMATS_SQL = r"""WITH d AS (
  SELECT _source_file, regexp_extract(date, '^ *([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) *$', ['a', 'b', 'y']) AS p
  FROM shop_sales WHERE regexp_matches(date, '^ *[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} *$')
),
r AS (
  SELECT _source_file, try_strptime(concat_ws('/', p.a, p.b, p.y), '%d/%m/%Y') IS NOT NULL AS day_first,
         try_strptime(concat_ws('/', p.b, p.a, p.y), '%d/%m/%Y') IS NOT NULL AS month_first
  FROM d
),
c AS (
  SELECT _source_file, count(*) AS dates, count(*) FILTER (day_first AND NOT month_first) AS only_day_first,
         count(*) FILTER (month_first AND NOT day_first) AS only_month_first
  FROM r GROUP BY _source_file
)
SELECT *, CASE WHEN only_day_first > 0 AND only_month_first > 0 THEN 'mixed' WHEN only_day_first > 0 THEN 'day/month/year'
               WHEN only_month_first > 0 THEN 'month/day/year' ELSE 'undecided' END AS format
FROM c"""
