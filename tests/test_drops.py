"""Date formats and distribution shifts of delivered sales files."""

import datetime as dt
import random

import pytest

from retailflow.plans import drops, drops_sql

from .conftest import assert_same_rows, data_root, duck_for

SALES = "date string, price double, discount double, marketing_spend double, units_sold int, _ingest_ts timestamp, _source_file string"


def file_rows(name, day, prices, date="2024-01-01"):
    return [(date, p, None, 1.0, 1, dt.datetime(2024, 1, day), name) for p in prices]


@pytest.mark.parametrize("root_name", ["sf0.01", "odd"])
def test_date_formats_match_reference_sql(spark, root_name):
    root = data_root(root_name)
    assert_same_rows(drops.sales_date_formats_job(spark, root), duck_for(root), drops_sql.SALES_DATE_FORMATS_SQL)


def test_date_formats_need_evidence_in_the_file_itself(spark):
    dates = {
        "day": ["13/02/2024", "03/04/2024", None, "2024-01-02"], "month": [" 02/13/2024 ", "1/1/2024"], "mixed": ["31/12/2023", "12/31/2023"],
        "open": ["03/04/2024", "30/30/2024", "0/0/2024"], "leap": ["29/2/2023", "2/29/2024"], "none": ["2024/01/02", "03/04/2024\n", "x 03/04/2024"],
    }
    rows = [(d, 1.0, 0.0, 0.0, 1, None, name) for name, ds in dates.items() for d in ds]
    found = {r["_source_file"]: (r["dates"], r["format"]) for r in drops.date_formats(spark.createDataFrame(rows, SALES)).collect()}
    assert found == {"day": (2, "day/month/year"), "month": (2, "month/day/year"), "mixed": (2, "mixed"), "open": (3, "undecided"), "leap": (2, "month/day/year")}


def plain_distance(new, old):
    return max(abs(sum(v <= x for v in new) / len(new) - sum(v <= x for v in old) / len(old)) for x in new + old)


def test_flags_a_shift_and_not_a_reshuffled_copy(spark):
    rng = random.Random(6)
    first = [round(rng.uniform(1, 50), 1) for _ in range(400)]
    files = {"b": first, "a": rng.sample(first, len(first)), "c": [p + 10 for p in first] + [None], "d": [None], "e": first[:3]}
    rows = [r for day, (name, prices) in enumerate(files.items(), 1) for r in file_rows(name, day, prices)]
    found = {(r["_source_file"], r["measure"]): r for r in drops.distribution_shifts(spark.createDataFrame(rows, SALES)).collect()}
    assert len(found) == 4 * 4
    assert (found["a", "price"]["previous_file"], found["a", "price"]["distance"], found["a", "price"]["shifted"]) == ("b", 0.0, False)
    assert found["c", "price"]["distance"] == pytest.approx(plain_distance(files["c"][:-1], files["a"]), abs=1e-12)
    assert found["c", "price"]["shifted"] and not found["c", "units_sold"]["shifted"]
    assert found["d", "price"]["distance"] is None and found["d", "price"]["shifted"] is None and found["e", "price"]["shifted"] is None
    assert found["d", "price"]["values"] == 0 and found["a", "discount"]["values"] == 0


def test_distances_of_the_sample_tables(spark):
    root = data_root("sf0.001")
    values = {}
    for r in spark.read.parquet(f"{root}/shop_sales.parquet").collect():
        for m in drops.MEASURES:
            values.setdefault((r["_source_file"], m), []).extend([] if r[m] is None else [r[m]])
    for r in drops.sales_drop_distribution_shift_job(spark, root).collect():
        new, old = values[r["_source_file"], r["measure"]], values[r["previous_file"], r["measure"]]
        assert (r["values"], r["previous_values"]) == (len(new), len(old))
        assert r["distance"] == pytest.approx(plain_distance(new, old), abs=1e-12)
