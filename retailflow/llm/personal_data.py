"""Find personal data by weak supervision, in DataFrame functions only.

Addresses, numbers and names are found by regular expressions.  Four kinds are
certain by their form and always reported: ``email``, ``ip``, ``card`` and
``phone``.  Others are candidates: ``iban``, ``id_number``, ``local_phone`` and
``name``.  On every span three labelers vote: its exact form, a gazetteer of
known codes and names, and words just before it.  Expectation-maximisation over
the counts of vote patterns estimates how far each labeler can be trusted and
how likely each pattern is personal data; a logistic regression trained on
those likelihoods, with length as a further feature, decides on the candidates.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable
from functools import partial, reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailflow.sources.lake import ensure_checkpoint_dir

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "iban", "id_number", "local_phone", "name")
LABELERS = ("form", "gazetteer", "context")
CONTEXT_CHARS = 40
MIN_PROBABILITY = 0.5
EM_ROUNDS = 50

#: Where each kind may stand.  Runs are entered at their start only, so long ones are read once, and none that repeats
#: without bound is given back, which would need stack for each part of it.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){13,18}+(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    "iban": r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}+(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
    "id_number": r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
    "local_phone": r"(?<![0-9+ ().-])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9])",
    "name": r"(?<![\p{L}\p{N}])\p{Lu}\p{Ll}+ \p{Lu}\p{Ll}+(?![\p{L}\p{N}])",
}
#: A cheap sign that a text may hold the kind at all.
SIGNS = {
    "email": "@", "ip": "[0-9]\\.[0-9]", "card": "[0-9][ -]?[0-9][ -]?[0-9][ -]?[0-9]", "phone": "\\+[0-9]",
    "iban": "[A-Z][A-Z][0-9][0-9]", "id_number": "[0-9]-[0-9][0-9]-[0-9]", "local_phone": "[0-9]{3}[ .-][0-9]{4}", "name": "\\p{Ll} \\p{Lu}\\p{Ll}",
}
OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"
#: Forms that speak for personal data, by kind.
FORMS = {
    "email": r"\.[A-Za-z]{2,}$", "ip": "^[1-9]", "card": "^(?:[3456]|2[2-7])", "phone": r"^\+[1-9]", "iban": "^[A-Z]{2}[0-9]{2}[ A-Z0-9]{11,34}$",
    "id_number": "^(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)", "local_phone": r"^\(?[2-9]", "name": r"^\p{L}{2,15} \p{L}{2,20}$",
}
#: Top-level domains, country codes and given names that are common.
GAZETTEERS = {
    "email": ("com", "org", "net", "edu", "gov", "io", "de", "fr", "es", "uk", "eu"),
    "iban": ("AT", "BE", "CH", "DE", "ES", "FR", "GB", "IE", "IT", "NL", "PL", "PT", "SE"),
    "name": (
        "Alice", "Ana", "Anna", "Antonio", "Carlos", "Carmen", "Charles", "Claire", "David", "Elena", "Emma", "Hans", "James", "Jean", "John",
        "José", "Juan", "Karl", "Klaus", "Laura", "Linda", "Louis", "Luis", "Maria", "Marie", "Mary", "Michael", "Paul", "Peter", "Pierre",
        "Robert", "Sarah", "Sophie", "Susan", "Thomas", "William",
    ),
}
#: Words that announce personal data, in any letter case.
CUES = r"(?i)(?<!\p{L})(?:e-?mail|mail|contact|phone|tel|call|fax|mobile|card|visa|account|iban|ssn|social security|name|mr|mrs|ms|dr|herr|frau|se[ñn]ora?|monsieur|madame|ip|address)\b"


def located(text: Column, kind: str, hits: Column) -> Column:
    """The hits of a kind's pattern with their places, from the lengths of the text between them."""
    gaps = F.transform(F.split(text, PATTERNS[kind], -1), F.length)
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<kind:string,start:int,end:int,value:string>>").alias("spans"))

    def place(state: Column, hit: Column) -> Column:
        begin = state["at"] + hit["gap"]
        end = begin + F.length(hit["value"])
        span = F.struct(F.lit(kind).alias("kind"), begin.alias("start"), end.alias("end"), hit["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    both = F.zip_with(hits, F.slice(gaps, F.lit(1), F.size(hits)), lambda value, gap: F.struct(value.alias("value"), gap.alias("gap")))
    return F.when(F.size(hits) > 0, F.aggregate(both, start, place, lambda state: state["spans"])).otherwise(start["spans"])


def holds(kind: str, value: Column) -> Column:
    """What the pattern alone doesn't check of the certain kinds."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(rf"^{OCTET}(?:\.{OCTET}){{3}}$")
    if kind == "card":
        return F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(10, 15)
    return F.lit(True)


def votes(text: Column, span: Column) -> list[Column]:
    """One boolean per labeler for a span of ``text``."""
    kind, value = span["kind"], span["value"]
    form = reduce(lambda other, k: F.when(kind == k, value.rlike(FORMS[k])).otherwise(other), KINDS, F.lit(False))
    known = (
        F.when(kind == "email", F.substring_index(value, ".", -1).isin(*GAZETTEERS["email"]))
        .when(kind == "iban", F.substring(value, 1, 2).isin(*GAZETTEERS["iban"]))
        .when(kind == "name", F.substring_index(value, " ", 1).isin(*GAZETTEERS["name"]))
        .otherwise(False)
    )
    begin = F.greatest(span["start"] - CONTEXT_CHARS, F.lit(0))
    return [form, known, F.substr(text, begin + 1, span["start"] - begin).rlike(CUES)]


def candidate_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, spans`` with every span's kind, place, votes and length class."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    nothing = F.array().cast("array<string>")
    hits = docs.select(F.col(id_col).alias("id"), text.alias("text")).select(
        "id", "text",
        *[F.when(F.col("text").rlike(SIGNS[k]), F.regexp_extract_all("text", F.lit(PATTERNS[k]), F.lit(0))).otherwise(nothing).alias(k) for k in KINDS],
    )
    places = hits.select("id", "text", *[F.filter(located(F.col("text"), k, F.col(k)), partial(_valid, k)).alias(k) for k in KINDS])

    def voted(span: Column) -> Column:
        named = [vote.cast("int").alias(name) for name, vote in zip(LABELERS, votes(F.col("text"), span))]
        length = F.least(F.floor((span["end"] - span["start"]) / 8), F.lit(4)).cast("int").alias("length")
        return F.struct(*[span[c].alias(c) for c in ("kind", "start", "end")], *named, length)

    return places.select("id", F.transform(F.concat(*KINDS), voted).alias("spans"))


def _valid(kind: str, span: Column) -> Column:
    return holds(kind, span["value"])


def pattern_likelihoods(patterns: Iterable[tuple[str, tuple[int, ...], int]], rounds: int = EM_ROUNDS) -> dict[tuple[str, tuple[int, ...]], float]:
    """How likely each (kind, votes) is personal data, by expectation-maximisation over their counts.

    Labelers are taken as independent given the truth.  Each kind has its own
    share of true spans; that of the certain kinds stays near one, which tells
    the two classes apart.
    """
    patterns = list(patterns)
    share = {kind: 0.99 if kind in BASE_KINDS else 0.3 for kind, _, _ in patterns}
    agree = {truth: [0.8 if truth else 0.2] * len(LABELERS) for truth in (0, 1)}  # chance of a vote for, given the truth
    likely: dict[tuple[str, tuple[int, ...]], float] = {}
    for _ in range(rounds):
        for kind, vote, _ in patterns:
            chance = {1: share[kind], 0: 1 - share[kind]}
            for truth in (0, 1):
                for p, v in zip(agree[truth], vote):
                    chance[truth] *= p if v else 1 - p
            likely[kind, vote] = chance[1] / (chance[0] + chance[1])
        for truth in (0, 1):
            weights = [(n * (likely[k, v] if truth else 1 - likely[k, v]), v) for k, v, n in patterns]
            total = sum(w for w, _ in weights)
            agree[truth] = [(sum(w * v[i] for w, v in weights) + (0.8 if truth else 0.2)) / (total + 1) for i in range(len(LABELERS))]
        for kind in share:
            own = [(n, likely[k, v]) for k, v, n in patterns if k == kind]
            if kind not in BASE_KINDS:
                share[kind] = (sum(n * p for n, p in own) + 0.3) / (sum(n for n, _ in own) + 1)
    return likely


def train_classifier(spans: DataFrame) -> Callable[[Column], Column]:
    """The span classifier: gives a span's log odds of being personal data as an expression."""
    features = ["kind", *LABELERS, "length"]
    counted = spans.select(F.explode("spans").alias("s")).select("s.*").groupBy(*features).count().collect()  # a few hundred rows at most
    if not counted:
        return lambda span: F.lit(0.0)
    merged: dict[tuple[str, tuple[int, ...]], int] = {}
    for row in counted:
        key = row["kind"], tuple(row[name] for name in LABELERS)
        merged[key] = merged.get(key, 0) + row["count"]
    likely = pattern_likelihoods([(*key, n) for key, n in merged.items()])
    rows = []
    for row in counted:
        p = likely[row["kind"], tuple(row[name] for name in LABELERS)]
        values = [float(row["kind"] == k) for k in KINDS] + [float(row[name]) for name in (*LABELERS, "length")]
        rows += [(*values, 1.0, p * row["count"]), (*values, 0.0, (1 - p) * row["count"])]
    names = [*KINDS, *LABELERS, "length"]
    table = spans.sparkSession.createDataFrame(rows, [*names, "label", "weight"])
    model = LogisticRegression(weightCol="weight", regParam=1e-3).fit(VectorAssembler(inputCols=names, outputCol="features").transform(table))
    weights = dict(zip(names, model.coefficients.toArray().tolist()))
    of_kind = F.create_map(*[F.lit(x) for k in KINDS for x in (k, weights[k])])

    def score(span: Column) -> Column:
        return sum((span[name] * weights[name] for name in (*LABELERS, "length")), of_kind[span["kind"]] + model.intercept)

    return score


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, found``: the personal data of each text as spans, an empty array for null and empty texts.

    Spans come by start, then in the order of :data:`KINDS`.  Certain kinds are
    always in; a candidate is in if the classifier gives it
    :data:`MIN_PROBABILITY` and no certain span overlaps it.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    spans = candidate_spans(docs, id_col, text_col).checkpoint()
    score = train_classifier(spans)
    limit = math.log(MIN_PROBABILITY / (1 - MIN_PROBABILITY))
    certain = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))

    def accepted(span: Column) -> Column:
        overlaps = F.exists("certain", lambda c: (c["start"] < span["end"]) & (span["start"] < c["end"]))
        return span["kind"].isin(*BASE_KINDS) | ((score(span) >= limit) & ~overlaps)

    rank = F.create_map(*[F.lit(x) for i, k in enumerate(KINDS) for x in (k, i)])
    chosen = F.filter("spans", accepted)
    ordered = F.array_sort(F.transform(chosen, lambda s: F.struct(s["start"].alias("start"), rank[s["kind"]].alias("rank"), s["end"].alias("end"), s["kind"].alias("kind"))))
    found = F.transform(ordered, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return spans.withColumn("certain", certain).select(F.col("id").alias(id_col), found.alias("found"))
