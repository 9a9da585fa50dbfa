"""Basket jobs against their reference SQL, on the small and the odd tables."""

from __future__ import annotations

import pytest

from retailflow.plans import baskets as B
from retailflow.plans import baskets_sql as Q

from .conftest import assert_same_rows, data_root, duck_for

CASES = [
    (B.silver_order_lines_job, Q.SILVER_ORDER_LINES_SQL),
    (B.top_products_job, Q.TOP_PRODUCTS_SQL),
    (B.orders_by_dow_hour_job, Q.ORDERS_BY_DOW_HOUR_SQL),
    (B.orders_by_dow_hour_all_lines_job, Q.ORDERS_BY_DOW_HOUR_ALL_LINES_SQL),
    (B.order_heatmap_job, Q.ORDER_HEATMAP_SQL),
    (B.reconcile_sources_job, Q.RECONCILE_SOURCES_SQL),
    (B.order_lines_quarantine_job, Q.ORDER_LINES_QUARANTINE_SQL),
    (B.row_loss_breakdown_job, Q.ROW_LOSS_BREAKDOWN_SQL),
    (B.reorder_rate_by_department_job, Q.REORDER_RATE_BY_DEPARTMENT_SQL),
    (B.reorder_rate_by_aisle_job, Q.REORDER_RATE_BY_AISLE_SQL),
    (B.basket_size_distribution_job, Q.BASKET_SIZE_DISTRIBUTION_SQL),
    (B.add_to_cart_position_by_product_job, Q.ADD_TO_CART_POSITION_BY_PRODUCT_SQL),
    (B.user_order_summary_job, Q.USER_ORDER_SUMMARY_SQL),
    (B.department_demand_by_hour_job, Q.DEPARTMENT_DEMAND_BY_HOUR_SQL),
    (B.user_product_history_job, Q.USER_PRODUCT_HISTORY_SQL),
    (B.reorder_rate_by_order_number_job, Q.REORDER_RATE_BY_ORDER_NUMBER_SQL),
    (B.department_aisle_rollup_job, Q.DEPARTMENT_AISLE_ROLLUP_SQL),
    (B.product_key_skew_job, Q.PRODUCT_KEY_SKEW_SQL),
    (B.approx_heavy_hitter_products_job, Q.APPROX_HEAVY_HITTER_PRODUCTS_SQL),
    (B.eval_set_summary_job, Q.EVAL_SET_SUMMARY_SQL),
    (B.dimension_key_conflicts_job, Q.DIMENSION_KEY_CONFLICTS_SQL),
    (B.unmatched_dimension_report_job, Q.UNMATCHED_DIMENSION_REPORT_SQL),
]


@pytest.mark.parametrize("root_name", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, root_name, job, sql):
    root = data_root(root_name)
    assert_same_rows(job(spark, root), duck_for(root), sql)

