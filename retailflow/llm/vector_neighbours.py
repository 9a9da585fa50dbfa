"""Near-duplicate vectors by product quantisation, complete for a given cosine.

Unit vectors of cosine ``c`` or more are at most ``sqrt(2 - 2c)`` apart.  Each
vector lies in the list of its nearest centroid, kept as codes of its residual
in a few subspaces.  It is compared with every list whose border is within that
distance, first by table look-ups over the codes and then, where the codes
allow a link at all, by exact cosine.  Both filters only rule out what can't be
a link, so none is lost.

Centroids and codebooks are fitted to a bounded sample; every vector is
indexed.  Equal vectors of a label are compared once and counted as often as
they occur.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailflow.operators.components import connected_components
from retailflow.sources.lake import ensure_checkpoint_dir

MIN_COSINE = 0.98
#: Vectors that the index is fitted to, and the most lists.
SAMPLE_ROWS = 20_000
MAX_LISTS = 4096
SUBSPACES = 8
CODES = 16
#: Vectors of a list that a task compares with others at a time.
BLOCK_ROWS = 4096
SLACK = 1e-6


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum((a**2).sum(1)[:, None] - 2 * a @ b.T + (b**2).sum(1), 0)


def k_means(rows: np.ndarray, k: int, rounds: int = 8, seed: int = 42) -> np.ndarray:
    """Distinct centres of ``rows``, ``k`` at most (Lloyd's algorithm)."""
    rng = np.random.default_rng(seed)
    centres = rows[rng.choice(len(rows), min(k, len(rows)), replace=False)]
    for _ in range(rounds):
        nearest = squared_distances(rows, centres).argmin(1)
        sizes = np.bincount(nearest, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, rows)
        centres = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centres)
    return np.unique(centres, axis=0)


@dataclass
class QuantisedIndex:
    """Centroids of the lists, and for each subspace the codebook of residuals."""

    centroids: np.ndarray
    codebooks: list[np.ndarray]
    min_cosine: float

    @classmethod
    def fit(cls, sample: np.ndarray, lists: int, min_cosine: float) -> QuantisedIndex:
        sample = unit(sample)
        centroids = k_means(sample, lists)
        residuals = sample - centroids[squared_distances(sample, centroids).argmin(1)]
        books = [k_means(part, CODES) for part in np.array_split(residuals, min(SUBSPACES, sample.shape[1]), axis=1)]
        return cls(centroids, books, min_cosine)

    @property
    def radius(self) -> float:
        """The farthest that linked unit vectors can be apart."""
        return float(np.sqrt(2 - 2 * self.min_cosine)) + SLACK

    def lists(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The home list of each unit vector, and which lists may hold a vector within the radius."""
        away = squared_distances(vectors, self.centroids)
        home = away.argmin(1)
        between = np.sqrt(squared_distances(self.centroids, self.centroids))[home]
        border = (away - away[np.arange(len(away)), home][:, None]) / np.maximum(2 * between, SLACK)
        near = border <= self.radius
        near[np.arange(len(near)), home] = True
        return home, near

    def encode(self, residuals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Codes of residuals, and how far each residual is from what its codes stand for."""
        parts = np.array_split(residuals, len(self.codebooks), axis=1)
        away = [squared_distances(part, book) for part, book in zip(parts, self.codebooks)]
        codes = np.stack([d.argmin(1) for d in away], 1)
        return codes, np.sqrt(sum(d.min(1) for d in away))

    def within(self, residuals: np.ndarray, codes: np.ndarray, errors: np.ndarray) -> np.ndarray:
        """Which coded vectors may lie within the radius of each query, by asymmetric distance."""
        parts = np.array_split(residuals, len(self.codebooks), axis=1)
        total = np.zeros((len(residuals), len(codes)))
        for i, (part, book) in enumerate(zip(parts, self.codebooks)):
            total += squared_distances(part, book)[:, codes[:, i]]
        return np.sqrt(total) - errors <= self.radius


def _usable(vector: str):
    """Neither null, empty nor zero, and without null or non-finite components."""
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(sound & F.exists(vector, lambda x: x != 0), F.lit(False))


def vector_links(classes: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """Compare distinct vectors ``id, label, vector, n``; returns ``id, links, other``.

    ``links`` sums the ``n`` of linked vectors over the rows of an id.  The
    ``id, other`` pairs connect all that is linked, without naming every link.
    """
    rows = classes.count()
    sample = classes.orderBy(F.xxhash64("id")).limit(SAMPLE_ROWS).select("vector").toPandas()["vector"]
    lists = min(MAX_LISTS, max(1, round(rows**0.5)))
    index = QuantisedIndex.fit(np.stack(sample).astype(np.float64), lists, min_cosine)

    def assign(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for at in range(0, len(frame), 1000):
                part = frame.iloc[at : at + 1000]
                home, near = index.lists(unit(np.stack(part["vector"]).astype(np.float64)))
                row, cell = near.nonzero()
                yield part.iloc[row].assign(cell=cell, home=home[row] == cell)

    placed = classes.mapInPandas(assign, f"{_ddl(classes)}, cell int, home boolean").checkpoint()
    sizes = placed.filter("home").groupBy("label", "cell").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    spread = placed.join(sizes, ["label", "cell"]).select(
        "*", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block")
    ).withColumn("member", F.col("home") & (F.col("block") == own))
    keys = ["label", "cell", "block"]
    ordered = spread.repartition(*keys).sortWithinPartitions(*keys, F.desc("member"))

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, members, block = None, [], None
        for frame in frames:
            for now, part in frame.groupby(keys, sort=False):
                if now != key:
                    if members and not block:
                        yield Block(index, key[1], members).links()
                    key, members, block = now, [], None
                if len(inside := part[part["member"]]):
                    members.append(inside)
                if members and len(outside := part[~part["member"]]):
                    if not block:
                        block = Block(index, key[1], members)
                        yield block.links()
                    yield block.links(outside)
        if members and not block:
            yield Block(index, key[1], members).links()

    return ordered.select("id", "label", "vector", "n", "cell", "block", "member").mapInPandas(compare, "id long, links long, other long")


class Block:
    """Vectors of one list, with their codes, that others are compared with."""

    def __init__(self, index: QuantisedIndex, cell: int, members: list[pd.DataFrame]):
        self.index, self.rows, self.centroid = index, pd.concat(members), index.centroids[cell]
        self.ids, self.n = self.rows["id"].to_numpy(), self.rows["n"].to_numpy()
        self.units = unit(np.stack(self.rows["vector"]).astype(np.float64))
        self.codes, self.errors = index.encode(self.units - self.centroid)
        self.group = np.arange(len(self.ids))  # members known to be connected share a number

    def links(self, queries: pd.DataFrame | None = None) -> pd.DataFrame:
        """Links of the queries, by default the members themselves, to the members."""
        queries = self.rows if queries is None else queries
        found = [r for at in range(0, len(queries), 256) for r in self._links(queries.iloc[at : at + 256])]
        return pd.DataFrame(found, columns=["id", "links", "other"], dtype=np.int64)

    def _links(self, queries: pd.DataFrame) -> Iterator[tuple[int, int, int]]:
        ids, units = queries["id"].to_numpy(), unit(np.stack(queries["vector"]).astype(np.float64))
        row, column = self.index.within(units - self.centroid, self.codes, self.errors).nonzero()
        other = ids[row] != self.ids[column]
        row, column = row[other], column[other]
        close = np.einsum("ij,ij->i", units[row], self.units[column]) >= self.index.min_cosine
        row, column = row[close], column[close]
        starts = np.flatnonzero(np.diff(row, prepend=-1))
        for a, b in zip(starts.tolist(), [*starts[1:].tolist(), len(row)]):
            linked = column[a:b]
            first, *more = np.unique(self.group[linked]).tolist()
            yield int(ids[row[a]]), int(self.n[linked].sum()), int(self.ids[first])
            for group in more:
                self.group[self.group == group] = first
                yield int(self.ids[first]), 0, int(self.ids[group])


def _ddl(df: DataFrame) -> str:
    return ", ".join(f"{name} {kind}" for name, kind in df.dtypes)


def near_duplicates(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label", min_cosine: float = MIN_COSINE
) -> DataFrame:
    """One row per vector: ``id_col, n_links, component_id, kept``.

    Vectors of equal label link at ``min_cosine`` or more.  ``component_id`` is
    the smallest id reached by links and ``kept`` tells whether it is the row's
    own.  Rows without an id or label, and vectors that are null, empty, zero
    or hold null or non-finite components, link with nothing; nor do vectors of
    different length.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector"))
    sound = rows.filter(F.col("id").isNotNull() & F.col("label").isNotNull() & _usable("vector"))
    classes = sound.groupBy("label", "vector").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("n")).checkpoint()
    lengths = [r[0] for r in classes.select(F.size("vector")).distinct().collect()]
    found = [vector_links(classes.filter(F.size("vector") == n), min_cosine) for n in lengths]
    links = reduce(DataFrame.union, found, classes.sparkSession.createDataFrame([], "id long, links long, other long")).checkpoint()
    groups = connected_components(links, "id", "other")
    counts = links.groupBy("id").agg(F.sum("links").alias("links"))
    known = classes.join(counts, "id", "left").join(groups, F.col("id") == F.col("node"), "left").select(
        "label", "vector", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"), F.coalesce("component", "id").alias("component")
    )
    joined = rows.join(known, ["label", "vector"], "left")
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    return joined.select(
        F.col("id").alias(id_col), F.when(F.col("id").isNotNull(), F.coalesce("n_links", F.lit(0))).otherwise(0).cast("long").alias("n_links"),
        component.alias("component_id"), F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"),
    )
