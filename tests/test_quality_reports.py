"""Cross-table reports against their reference SQL."""

from __future__ import annotations

import pytest

from retailflow.plans import quality, quality_sql

from .conftest import assert_same_rows, data_root, duck_for


@pytest.mark.parametrize("root_name", ["sf0.001", "odd"])
@pytest.mark.parametrize(
    "job,sql",
    [
        (quality.layer_quality_report_job, quality_sql.LAYER_QUALITY_REPORT_SQL),
        (quality.sales_by_weekday_job, quality_sql.SALES_BY_WEEKDAY_SQL),
        (quality.aisle_order_penetration_job, quality_sql.AISLE_ORDER_PENETRATION_SQL),
    ],
)
def test_report_matches_reference_sql(spark, root_name, job, sql):
    root = data_root(root_name)
    assert_same_rows(job(spark, root), duck_for(root), sql)
