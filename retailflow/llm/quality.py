"""Quality rules per document and per host.

A document fails if it is too short, repeats itself too much, or has more
symbols than words.  A host whose documents mostly fail is rejected as a
whole; its failure rate is first shrunk towards that of all hosts, so that a
few bad pages don't condemn a small host.
"""

from __future__ import annotations

from collections import Counter

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retailflow.operators.relational import broadcast_if_small
from retailflow.sources.lake import ensure_checkpoint_dir

MIN_WORDS = 50
MAX_REPEATED_SHARE = 0.5
MAX_SYMBOLS_PER_WORD = 1.0
MAX_HOST_FAILURE_RATE = 0.5
WINDOW_WORDS = 3
SYMBOLS = "#*$%&|<>"
WHITE_SPACE = " \t\n\v\f\r"
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def text_statistics(text: str | None) -> tuple[int, int, int, int, int]:
    """Counts named by :data:`STATISTICS`; all 0 for a null text or one without words.

    Words are what ASCII white space separates, compared as written.
    ``n_dup_lines`` counts lines with a word that equal an earlier line;
    ``n_repeat_words`` counts words inside a three-word window that occurs
    more than once, its first occurrence included.
    """
    raw = text.encode() if text else b""
    words = raw.split()
    if not words:
        return 0, 0, sum(map(raw.count, SYMBOLS.encode())), 0, 0
    lines = [line for line in raw.split(b"\n") if line.strip()]
    windows = list(zip(*(words[i:] for i in range(WINDOW_WORDS))))
    repeated = 0
    if len(set(windows)) < len(windows):
        times = Counter(windows)
        covered = set()
        for at, window in enumerate(windows):
            if times[window] > 1:
                covered.update(range(at, at + WINDOW_WORDS))
        repeated = len(covered)
    return (
        len(words),
        len(text) - sum(map(text.count, WHITE_SPACE)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated,
    )


@F.pandas_udf(T.StructType([T.StructField(name, T.LongType()) for name in STATISTICS]))
def _statistics(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([text_statistics(t) for t in texts], columns=STATISTICS)


def base_failed() -> Column:
    """Too few words, or too many of them repeated."""
    return (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") > MAX_REPEATED_SHARE * F.col("n_words"))


def rule_failed() -> Column:
    """Any document rule: the base ones, or more symbols than words."""
    return base_failed() | (F.col("n_symbols") > MAX_SYMBOLS_PER_WORD * F.col("n_words"))


def host_failure_rates(judged: DataFrame, host_col: str = "host", failed_col: str = "failed") -> DataFrame:
    """``host, rows, failures, rate`` with the rate shrunk by a beta prior fitted to all hosts.

    The prior has the mean of the hosts' rates and their variance beyond what
    sampling alone explains (method of moments).  It counts as at least one and
    at most a million documents.  Rows without a host are left out.
    """
    hosts = judged.filter(F.col(host_col).isNotNull()).groupBy(F.col(host_col).alias("host")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum(F.col(failed_col).cast("long")).alias("failures")
    )
    share = F.col("failures") / F.col("rows")
    fit = hosts.agg(F.avg(share).alias("mean"), F.var_pop(share).alias("variance"), F.avg(1 / F.col("rows")).alias("inverse")).first()
    mean, spread = fit["mean"] or 0.0, (fit["mean"] or 0.0) * (1 - (fit["mean"] or 0.0))
    between = (fit["variance"] or 0.0) - spread * (fit["inverse"] or 0.0)
    weight = min(max(spread / between - 1, 1.0), 1e6) if between > 0 else 1e6
    return hosts.withColumn("rate", (F.col("failures") + mean * weight) / (F.col("rows") + weight))


def judge_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source") -> DataFrame:
    """One row per document: ``id_col``, its statistics, ``base_failed`` and ``kept``.

    ``kept`` is true if the document passes every rule and its host isn't
    rejected; one without a host is judged by its own rules alone.  Documents
    aren't shuffled by host while the rejected hosts are few enough to broadcast.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    measured = docs.select(F.col(id_col).alias("id"), F.col(host_col).alias("host"), _statistics(F.col(text_col)).alias("s"))
    judged = measured.select("id", "host", "s.*").withColumns({"base_failed": base_failed(), "failed": rule_failed()}).checkpoint()
    rejected = host_failure_rates(judged).filter(F.col("rate") > MAX_HOST_FAILURE_RATE).select("host", F.lit(True).alias("out"))
    return judged.join(broadcast_if_small(rejected), "host", "left").select(
        F.col("id").alias(id_col), *STATISTICS, "base_failed", (~F.col("failed") & F.col("out").isNull()).alias("kept")
    )
