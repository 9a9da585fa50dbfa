"""Similar texts against all pairs, compared one by one."""

import random

import pytest

from retailflow.operators.similar_texts import similar_pairs
from retailflow.plans.catalog_names import similar_product_names, similar_product_names_job

from .conftest import data_root


def pieces(text):
    return {text[i : i + 3] for i in range(max(len(text) - 2, 1))}


def all_pairs(texts, threshold):
    out = {}
    for a in texts:
        for b in texts:
            share = len(pieces(a) & pieces(b)) / len(pieces(a) | pieces(b)) if a and b else 0
            if a < b and share >= threshold:
                out[a, b] = share
    return out


@pytest.mark.parametrize("threshold", [0.3, 0.8, 1.0])
def test_equals_all_pairs(spark, threshold):
    rng = random.Random(7)
    texts = ["", "a", "ab", "aaaa", "aaaaa", "日本語", "日本語日本語"]
    for _ in range(120):
        base = "".join(rng.choice("abcé ") for _ in range(rng.randint(1, 25)))
        at = rng.randrange(len(base))
        texts += [base, base[:at] + rng.choice("xa") + base[at + 1 :], base + "s"]
    df = spark.createDataFrame([(t,) for t in texts + texts[:9] + [None]], "name string")
    found = {(r["a"], r["b"]): r["similarity"] for r in similar_pairs(df, "name", threshold).collect()}
    assert found == all_pairs(set(texts), threshold)


def test_case_and_spaces_do_not_matter(spark):
    rows = [(1, "Dark  Chocolate Bar"), (1, "dark chocolate bar "), (2, "DARK CHOCOLATE BAR"), (3, "Dark Chocolate Bars"), (4, "Milk"), (5, " ")]
    found = [tuple(r) for r in similar_product_names(spark.createDataFrame(rows, "product_id long, product_name string")).collect()]
    assert found == [("dark chocolate bar", "dark chocolate bars", 16 / 17, 2, 1)]


def test_sample_catalog(spark):
    root = data_root("odd")
    names = {" ".join(r[0].lower().split()) for r in spark.read.parquet(f"{root}/grocery_products.parquet").select("product_name").collect()}
    found = {(r["name_a"], r["name_b"]): r["similarity"] for r in similar_product_names_job(spark, root).collect()}
    assert found == all_pairs(names, 0.8)


def test_many_names_of_common_pieces(spark):
    texts = [f"{kind} {thing} {size}" for kind in ("organic", "organics", "frozen", "zesty") for thing in ("pasta", "pastas", "kimchi") for size in ("1 l", "10 l", "500 g")]
    found = {(r["a"], r["b"]): r["similarity"] for r in similar_pairs(spark.createDataFrame([(t,) for t in texts], "name string"), "name").collect()}
    assert found == all_pairs(texts, 0.8)
