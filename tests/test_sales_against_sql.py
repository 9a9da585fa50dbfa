"""Sales jobs against their reference SQL, on the small and the odd tables."""

from __future__ import annotations

import pytest

from retailflow.plans import sales as S
from retailflow.plans import sales_sql as Q

from .conftest import assert_same_rows, data_root, duck_for

CASES = [
    (S.silver_sales_job, Q.SILVER_SALES_SQL),
    (S.monthly_by_category_job, Q.MONTHLY_BY_CATEGORY_SQL),
    (S.segment_by_category_job, Q.SEGMENT_BY_CATEGORY_SQL),
    (S.top_month_category_rows_job, Q.TOP_MONTH_CATEGORY_ROWS_SQL),
    (S.mart_revenue_reconciliation_job, Q.MART_REVENUE_RECONCILIATION_SQL),
    (S.compare_layers_job, Q.COMPARE_LAYERS_SQL),
    (S.sales_quarantine_job, Q.SALES_QUARANTINE_SQL),
    (S.sales_quarantine_reload_job, Q.SALES_QUARANTINE_RELOAD_SQL),
    (S.sales_rejection_breakdown_job, Q.SALES_REJECTION_BREAKDOWN_SQL),
    (S.redelivered_sales_report_job, Q.REDELIVERED_SALES_REPORT_SQL),
    (S.late_sales_report_job, Q.LATE_SALES_REPORT_SQL),
    (S.top_category_per_month_job, Q.TOP_CATEGORY_PER_MONTH_SQL),
    (S.category_month_over_month_job, Q.CATEGORY_MONTH_OVER_MONTH_SQL),
    (S.marketing_efficiency_by_category_job, Q.MARKETING_EFFICIENCY_BY_CATEGORY_SQL),
    (S.discount_band_revenue_job, Q.DISCOUNT_BAND_REVENUE_SQL),
    (S.segment_share_of_revenue_job, Q.SEGMENT_SHARE_OF_REVENUE_SQL),
    (S.daily_revenue_moving_average_job, Q.DAILY_REVENUE_MOVING_AVERAGE_SQL),
    (S.category_name_variants_job, Q.CATEGORY_NAME_VARIANTS_SQL),
    (S.sales_rollup_job, Q.SALES_ROLLUP_SQL),
    (S.price_percentiles_by_category_job, Q.PRICE_PERCENTILES_BY_CATEGORY_SQL),
    (S.silver_sales_partitioned_write_job, Q.SILVER_SALES_PARTITIONED_WRITE_SQL),
]


@pytest.mark.parametrize("root_name", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, root_name, job, sql):
    root = data_root(root_name)
    assert_same_rows(job(spark, root), duck_for(root), sql)
