"""Physical-plan checks: JVM-only batch jobs, pruned scans, top-k without a global sort."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from retailflow.plans import baskets as B
from retailflow.plans import sales as S
from retailflow.sources.tables import RawTables

from .conftest import data_root

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def tables(spark):
    return RawTables(spark, data_root("sf0.001"))


@pytest.mark.parametrize(
    "build",
    [
        lambda t: S.monthly_by_category(S.clean_sales(t.shop_sales)),
        lambda t: S.sales_quarantine(t.shop_sales),
        lambda t: S.daily_revenue_moving_average(S.clean_sales(t.shop_sales)),
        lambda t: B.top_products(B.fact_from(t)),
        lambda t: B.orders_by_dow_hour(B.fact_from(t)),
        lambda t: B.order_lines_quarantine(t.grocery_lines_prior, t.grocery_lines_train, t.grocery_orders, t.grocery_products),
        lambda t: B.approx_unique_customers_by_product(B.fact_from(t)),
    ],
)
def test_batch_jobs_stay_in_the_jvm(tables, build):
    text = plan_text(build(tables))
    assert not any(node in text for node in PYTHON_NODES)


def test_scan_reads_only_the_columns_it_needs(tables):
    text = plan_text(S.category_name_variants(tables.shop_sales))
    schemas = re.findall(r"ReadSchema: (struct<.*>)", text)
    assert schemas == ["struct<product_category:string>"]


def test_top_products_uses_a_bounded_top_k(tables):
    text = plan_text(B.top_products(B.fact_from(tables)))
    assert "TakeOrderedAndProject" in text


@pytest.mark.parametrize(
    "build",
    [
        lambda t: S.sales_rejection_breakdown(t.shop_sales),
        lambda t: B.basket_size_distribution(B.fact_from(t)),
        lambda t: B.product_key_skew(t.grocery_lines_prior, t.grocery_lines_train),
        lambda t: B.row_loss_breakdown(t.grocery_lines_prior, t.grocery_lines_train, t.grocery_orders, t.grocery_products),
    ],
)
def test_totals_attach_as_scalar_subqueries_not_cross_joins(tables, build):
    text = plan_text(build(tables))
    assert "BroadcastNestedLoopJoin" not in text and "CartesianProduct" not in text
