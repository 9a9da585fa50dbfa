"""Approximate and sampling jobs checked against their stated error bounds."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest

from retailflow.plans import baskets as B
from retailflow.plans import sales as S
from retailflow.plans.baskets_sql import FACT_CTE
from retailflow.plans.sales_sql import SILVER_SALES_SQL
from retailflow.sources.tables import SHOP_SALES, read_raw

from .conftest import data_root, duck_for


@pytest.mark.parametrize("root_name", ["sf0.001", "odd"])
def test_unique_customers_estimate_within_five_percent(spark, root_name):
    root = data_root(root_name)
    exact = dict(
        duck_for(root)
        .sql(f"WITH {FACT_CTE} SELECT product_id, count(DISTINCT user_id) FROM fact GROUP BY product_id")
        .fetchall()
    )
    got = {r["product_id"]: r["customers_estimate"] for r in B.approx_unique_customers_by_product_job(spark, root).collect()}
    assert set(got) == set(exact)
    for product, n in exact.items():
        if n == 0:
            assert got[product] == 0
        else:
            assert abs(got[product] - n) <= 0.05 * n


@pytest.mark.parametrize("root_name", ["sf0.001", "odd"])
def test_basket_size_quantiles_rank_error(spark, root_name):
    root = data_root(root_name)
    sizes = [
        r[0]
        for r in duck_for(root)
        .sql(f"WITH {FACT_CTE} SELECT count(DISTINCT product_id) FROM fact GROUP BY order_id")
        .fetchall()
    ]
    n = len(sizes)
    got = {r["q"]: r["basket_size"] for r in B.approx_basket_size_quantiles_job(spark, root).collect()}
    assert set(got) == {0.5, 0.9, 0.99}
    for q, size in got.items():
        assert size in sizes
        assert sum(1 for s in sizes if s < size) <= (q + 0.01) * n
        assert sum(1 for s in sizes if s <= size) >= (q - 0.01) * n


@pytest.mark.parametrize("root_name", ["sf0.001", "odd"])
def test_revenue_quantiles_rank_error(spark, root_name):
    root = data_root(root_name)
    rows = duck_for(root).sql(f"{SILVER_SALES_SQL}").fetchall()
    by_cat = defaultdict(list)
    for r in rows:
        if r[7] is not None:
            by_cat[r[1]].append(r[7])
    got = {r["product_category"]: r for r in S.approx_revenue_quantiles_by_category_job(spark, root).collect()}
    assert set(got) == set(by_cat)
    for cat, values in by_cat.items():
        n = len(values)
        r = got[cat]
        assert r["rows"] == n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"])):
            assert v in values
            assert sum(1 for x in values if x < v) <= q * n + 0.01 * n + 1
            assert sum(1 for x in values if x <= v) >= q * n - 0.01 * n - 1


def test_sample_is_proportional_unique_and_independent_of_partitioning(spark):
    root = data_root("sf0.01")
    silver = S.clean_sales(read_raw(spark, root, SHOP_SALES)).cache()
    p = 0.01
    a = S.sample_sales(silver.repartition(3), p, seed=7).collect()
    b = S.sample_sales(silver.repartition(11), p, seed=7).collect()

    def key(r):
        return tuple(r[c] for c in S.BUSINESS_COLUMNS)

    assert sorted(map(key, a), key=repr) == sorted(map(key, b), key=repr)
    assert len(set(map(key, a))) == len(a)
    totals = Counter(r["product_category"] for r in silver.select("product_category").collect())
    picked = Counter(r["product_category"] for r in a)
    for cat, n in totals.items():
        assert abs(picked[cat] - n * p) <= 4 * math.sqrt(n * p * (1 - p)) + 1
    other = S.sample_sales(silver, p, seed=8).collect()
    assert sorted(map(key, other), key=repr) != sorted(map(key, a), key=repr)
    silver.unpersist()
