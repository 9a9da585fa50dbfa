"""Log-likelihood of whole documents under a small recurrent language model.

The model is a gated recurrent unit over word classes.  Its softmax is factored:
the network gives the probability of the next word's class, the word counts
that of the word within its class.  Common words are put into classes by the
words around them in all training texts, so classes follow language and topic; other common words,
rare words and the end of a text are one class each.  Words seen once count as
rare.  While learning, those seen twice do too: without the text at hand they would
have been seen once, as words of a new text are.

Counts and the network cover every word of every training document.  The network
learns by truncated backpropagation: gradients are cut after some words, while
its state is carried on to the end of the text.  In each round tasks train
copies on their own texts, which are then averaged.  Scoring
reads complete documents and carries the network's state from start to end.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailflow.sources.lake import ensure_checkpoint_dir

#: Words that every task knows; the counts of all others are joined to the texts that hold them.
COMMON_WORDS = 200_000
CLASSED_WORDS = 8192
CONTEXT_WORDS = 256
CLASSES = 64
HIDDEN = 24
#: After how many words gradients are cut, and how many texts are read side by side.
STEPS = 16
BATCH = 256
ROUNDS = 2
SPACES = r"[ \t\n\x0B\f\r]+"
END = ""  # no word is empty, so this stands for the end of a text


def lower_ascii(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def word_counts(texts: DataFrame) -> DataFrame:
    """``word, n`` of the column ``text``, with one end for every row."""
    words = texts.select(F.explode(F.split(lower_ascii(F.col("text")), SPACES)).alias("word")).filter("word != ''")
    ends = texts.agg(F.lit(END).alias("word"), F.count(F.lit(1)).alias("n")).filter("n > 0")
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n")).union(ends)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


@dataclass
class Network:
    """A gated recurrent unit over classes; ``weights`` maps names to arrays."""

    weights: dict[str, np.ndarray]
    moments: dict[str, list[np.ndarray]] = field(default_factory=dict)
    steps: int = 0

    @classmethod
    def start(cls, frequencies: np.ndarray, hidden: int = HIDDEN, seed: int = 42) -> Network:
        """Small random weights that predict each class by its frequency."""
        rng, k = np.random.default_rng(seed), len(frequencies)
        shapes = {"input": (k + 1, 3 * hidden), "gates": (hidden, 2 * hidden), "update": (hidden, hidden), "output": (hidden, k)}
        weights = {name: (rng.standard_normal(shape) * 0.1).astype(np.float32) for name, shape in shapes.items()}
        return cls(weights | {"bias": np.log(frequencies / frequencies.sum()).astype(np.float32)})

    def step(self, state: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, ...]:
        """The next state after reading classes ``before``, and the gates that led to it."""
        w, h = self.weights, state.shape[1]
        given = w["input"][before]
        gates = sigmoid(given[:, : 2 * h] + state @ w["gates"])
        keep, reset = gates[:, :h], gates[:, h:]
        new = np.tanh(given[:, 2 * h :] + (reset * state) @ w["update"])
        return new + keep * (state - new), keep, reset, new

    def class_logs(self, state: np.ndarray, classes: np.ndarray) -> np.ndarray:
        """Natural log probability of each row's class."""
        scores = state @ self.weights["output"] + self.weights["bias"]
        return scores[np.arange(len(classes)), classes] - np.log(np.exp(scores).sum(1))

    def learn(self, texts: list[np.ndarray], rate: float = 0.01) -> None:
        """One pass over all classes of ``texts``, each closed by the last class, by truncated backpropagation.

        Texts are dealt over lanes that are read side by side.  The state is
        carried through a text and starts anew with the next one in its lane.
        """
        lanes: list[tuple[int, int, list[np.ndarray]]] = [(0, i, []) for i in range(min(BATCH, len(texts)))]
        for text in sorted(texts, key=len, reverse=True):
            size, i, held = lanes[0]
            held.append(text)
            heapq.heapreplace(lanes, (size + len(text), i, held))
        lanes.sort(key=lambda lane: (-lane[0], lane[1]))
        rng = np.random.default_rng(len(texts))
        flat = np.concatenate([held[k] for _, _, held in lanes for k in rng.permutation(len(held))] or [np.zeros(0, np.int64)])
        lengths = np.array([size for size, _, _ in lanes], np.int64)
        first = np.cumsum(lengths) - lengths
        state = np.zeros((len(lanes), self.weights["output"].shape[0]), np.float32)
        before = np.full(len(lanes), self.weights["output"].shape[1] - 1)
        for at in range(0, int(lengths.max(initial=0)), STEPS):
            alive = int((lengths > at).sum())
            places = at + np.arange(STEPS)
            inside = places < lengths[:alive, None]
            part = np.where(inside, flat[np.minimum(first[:alive, None] + places, len(flat) - 1)], -1)
            state, gradients = self._gradients(state[:alive], before[:alive], part)
            self._descend(gradients, rate * math.sqrt(alive / BATCH))  # few lanes give noisy gradients
            before = part[:, -1]

    def _gradients(self, state: np.ndarray, before: np.ndarray, part: np.ndarray) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        """The state after ``part`` (-1 where a lane has ended), and the gradients of its mean loss."""
        w, trace, (start, end) = self.weights, [], (self.weights["input"].shape[0] - 1, self.weights["output"].shape[1] - 1)
        for target in part.T:
            inner = (before != end)[:, None]
            state, before = state * inner, np.where(before == end, start, before)
            after, *gates = self.step(state, before)
            trace.append((state, before, inner, after, *gates))
            state, before = after, target
        olds, befores, afters = (np.concatenate([step[i] for step in trace]) for i in (0, 1, 3))
        targets = part.T.ravel()
        error = afters @ w["output"]
        error += w["bias"]
        np.exp(error, out=error)
        share = (targets >= 0) / np.float32(max(1, int((targets >= 0).sum())))
        error *= (share / error.sum(1))[:, None]
        error[np.arange(len(targets)), targets] -= share
        given = (error @ w["output"].T).reshape(len(trace), *state.shape)
        back, changes, resets = np.zeros_like(state), [], []
        for direct, (old, _, inner, _, keep, reset, new) in zip(given[::-1], reversed(trace)):
            back = back + direct
            d_new = back * (1 - keep) * (1 - new**2)
            d_reset_state = d_new @ w["update"].T
            d_gates = np.concatenate((back * (old - new) * keep * (1 - keep), d_reset_state * old * reset * (1 - reset)), 1)
            changes.append(np.concatenate((d_gates, d_new), 1))
            resets.append(reset * old)
            back = (back * keep + d_reset_state * reset + d_gates @ w["gates"].T) * inner
        change, two = np.concatenate(changes[::-1]), 2 * state.shape[1]
        read = np.zeros((len(befores), start + 1), np.float32)
        read[np.arange(len(befores)), befores] = 1
        return state, {
            "input": read.T @ change, "gates": olds.T @ change[:, :two], "update": np.concatenate(resets[::-1]).T @ change[:, two:],
            "output": afters.T @ error, "bias": error.sum(0),
        }

    def _descend(self, grads: dict[str, np.ndarray], rate: float) -> None:
        """One step of Adam."""
        self.steps += 1
        for name, grad in grads.items():
            mean, square = self.moments.setdefault(name, [np.zeros_like(grad), np.zeros_like(grad)])
            mean += 0.1 * (grad - mean)
            square += 0.001 * (grad**2 - square)
            scale = np.sqrt(square / (1 - 0.999**self.steps)) + 1e-6
            self.weights[name] -= (rate * mean / (1 - 0.9**self.steps) / scale).astype(np.float32)


@dataclass
class Vocabulary:
    """Common words with their counts and classes; the last two classes are for rare words and the end."""

    number: dict[bytes, int]
    logs: np.ndarray  # log10(count + 1)
    classes: np.ndarray
    masses: np.ndarray  # sum of count + 1 by class

    @property
    def rare(self) -> int:
        return len(self.masses) - 2

    def classes_of(self, words: list[bytes]) -> np.ndarray:
        numbers = np.fromiter(map(self.number.get, words, repeat(-1)), np.int64, len(words))
        return np.where(numbers >= 0, self.classes[numbers], self.rare)


def numbered_words(texts: DataFrame, number: dict[bytes, int]) -> DataFrame:
    """``words``: the numbers of each text's words as 32-bit integers, -1 for words that have none."""
    shared = texts.sparkSession.sparkContext.broadcast(number)

    def look_up(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            split = (text.encode().lower().split() for text in frame["text"])
            yield pd.DataFrame({"words": [np.fromiter(map(shared.value.get, words, repeat(-1)), np.int32, len(words)).tobytes() for words in split]})

    return texts.mapInPandas(look_up, "words binary")


def neighbour_counts(numbered: DataFrame, size: int) -> np.ndarray:
    """How often each of the first :data:`CONTEXT_WORDS` words stands within four words of each of the first ``size``, in all texts."""
    context = min(size, CONTEXT_WORDS)

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        near, gap = np.zeros(size * context, np.int64), np.full(4, -1, np.int32).tobytes()
        for frame in frames:
            ids = np.frombuffer(gap.join(frame["words"]), np.int32)
            for distance in (1, 2, 3, 4):
                for a, b in ((ids[:-distance], ids[distance:]), (ids[distance:], ids[:-distance])):
                    both = (a >= 0) & (a < size) & (b >= 0) & (b < context)
                    near += np.bincount(a[both] * context + b[both], minlength=len(near))
        places = np.flatnonzero(near)
        yield pd.DataFrame({"place": places, "n": near[places]})

    sums = numbered.mapInPandas(count, "place int, n long").groupBy("place").agg(F.sum("n").alias("n")).toArrow()
    near = np.zeros(size * context, np.float32)
    near[sums["place"].to_numpy()] = sums["n"].to_numpy()
    return near.reshape(size, context)


def word_classes(near: np.ndarray, seed: int = 42) -> np.ndarray:
    """Classes of words by k-means over the common words that stand near them, given their counts."""
    size = len(near)
    near = np.sqrt(near / np.maximum(near.sum(1, keepdims=True), 1))
    rng = np.random.default_rng(seed)
    centres = near[rng.choice(size, min(CLASSES, size), replace=False)]
    nearest = np.zeros(size, np.int64)
    for _ in range(10):
        nearest = (near @ centres.T - (centres**2).sum(1) / 2).argmax(1)
        members = np.bincount(nearest, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, near)
        centres = np.where(members[:, None] > 0, sums / np.maximum(members, 1)[:, None], centres)
    return nearest


def common_words(counts: DataFrame) -> pd.DataFrame:
    """The most frequent words with their counts, :data:`COMMON_WORDS` at most.

    Words are first counted in classes of similar frequency; as many classes
    are taken as fit, so never more than that many rows reach the driver.
    """
    words = counts.filter(F.col("word") != END).withColumn("level", F.floor(F.log2("n") * 16))
    least, taken = None, 0
    for level in words.groupBy("level").count().orderBy(F.desc("level")).collect():
        taken += level["count"]
        if taken > COMMON_WORDS:
            break
        least = level["level"]
    chosen = words.filter(F.col("level") >= least) if least is not None else words.limit(0)
    return chosen.select("word", "n").toPandas().sort_values(["n", "word"], ascending=[False, True], ignore_index=True)


def fit(texts: DataFrame, counts: DataFrame) -> tuple[Vocabulary, Network]:
    """Learn from the rows of ``text``, given their word counts."""
    common = common_words(counts)
    total = counts.agg(
        F.sum("n").alias("tokens"), F.sum(F.col("n") + 1).alias("mass"), F.sum(F.when(F.col("word") == END, F.col("n"))).alias("ends")
    ).first()
    number = {word.encode(): i for i, word in enumerate(common["word"])}
    numbered = numbered_words(texts, number).checkpoint()
    classes = np.full(len(number) + 1, CLASSES, np.int64)  # one class for common words without their own
    size = min(CLASSED_WORDS, len(number))
    classed = word_classes(neighbour_counts(numbered, size)) if size else classes[:0]
    classes[: len(classed)] = classed
    uses = common["n"].to_numpy(np.float64)
    learned = classes.copy()
    classes[np.flatnonzero(uses == 1)] = learned[np.flatnonzero(uses <= 2)] = CLASSES + 1
    mass = np.bincount(classes[:-1], weights=uses + 1, minlength=CLASSES + 2)
    ends = float(total["ends"] or 0)
    mass[-1] += float(total["mass"] or 0) - mass.sum() - (ends + 1 if ends else 0) + 1
    mass = np.append(mass, ends + 1)
    vocabulary = Vocabulary(number, np.log10(np.append(uses, 0) + 1), classes, mass)
    frequencies = np.append(np.bincount(learned[:-1], weights=uses, minlength=CLASSES + 2), ends)
    frequencies[-2] += float(total["tokens"] or 0) - frequencies.sum()
    network = Network.start(np.maximum(frequencies, 1))
    for turn in range(ROUNDS):
        network = _trained(numbered, learned, network, 0.02 / (1 + 3 * turn))
    return vocabulary, network


def _trained(numbered: DataFrame, classes: np.ndarray, network: Network, rate: float) -> Network:
    """The average of copies of the network that tasks trained on their own texts, given the words' classes."""
    rare = CLASSES + 1

    def train(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        copy, words = Network({k: v.copy() for k, v in network.weights.items()}), 0
        for frame in frames:
            numbers = [np.frombuffer(text, np.int32) for text in frame["words"]]
            texts = [np.append(np.where(n >= 0, classes[n], rare), rare + 1) for n in numbers]
            copy.learn(texts, rate)
            words += sum(map(len, texts))
        if words:
            flat = np.concatenate([v.ravel() for v in copy.weights.values()]).astype(np.float64)
            yield pd.DataFrame({"place": np.arange(len(flat)), "value": flat * words, "words": words})

    parts = numbered.mapInPandas(train, "place int, value double, words long")
    mean = parts.groupBy("place").agg((F.sum("value") / F.sum("words")).alias("value")).toPandas().sort_values("place")["value"].to_numpy()
    if not len(mean):
        return network
    weights, at = {}, 0
    for name, old in network.weights.items():
        weights[name] = mean[at : at + old.size].reshape(old.shape).astype(np.float32)
        at += old.size
    return Network(weights)


def class_score(texts: list[np.ndarray], network: Network) -> np.ndarray:
    """log10 probability of each text's classes, all texts read side by side from start to end."""
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    order = np.argsort(-lengths, kind="stable")
    flat = np.concatenate(texts)
    first = (np.cumsum(lengths) - lengths)[order]
    total = np.zeros(len(texts))
    state = np.zeros((len(texts), network.weights["output"].shape[0]), np.float32)
    before = np.full(len(texts), network.weights["input"].shape[0] - 1)
    alive = np.searchsorted(-lengths[order], -np.arange(1, lengths.max(initial=0) + 1), side="right")
    for place, rows in enumerate(alive.tolist()):
        state = network.step(state[:rows], before[:rows])[0]
        before = flat[first[:rows] + place]
        total[:rows] += network.class_logs(state, before)
    out = np.empty(len(texts))
    out[order] = total / np.log(10)
    return out


def score_documents(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every document, learning from those that aren't ``held_out``.

    Returns ``id_col, held_out, n_tokens, n_known, train_tokens, base_score, score``.
    Tokens are words between ASCII white space, A-Z lowered, and one end for
    each text; a null text counts as empty.  ``base_score`` is the log10
    probability under word counts with one added, ``score`` under the network.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), F.coalesce(held_out, F.lit(False)).alias("held_out"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    training = rows.filter(~F.col("held_out")).select("text")
    counts = word_counts(training).checkpoint()
    size = counts.agg(F.sum("n").alias("tokens"), F.count(F.lit(1)).alias("words")).first()
    tokens = size["tokens"] or 0
    vocabulary, network = fit(training, counts)
    shared = spark.sparkContext.broadcast(vocabulary)

    def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = shared.value
        end, within = len(known.masses) - 1, np.log10(np.maximum(known.masses, 1))
        for frame in frames:
            texts, rare, logs = [], [], np.zeros(len(frame))
            n_known = np.zeros(len(frame), np.int64)
            for i, text in enumerate(frame["text"]):
                words = text.encode().lower().split()
                numbers = np.fromiter(map(known.number.get, words, repeat(-1)), np.int64, len(words))
                missing = np.flatnonzero(numbers < 0)
                classes = known.classes[numbers]
                classes[missing] = known.rare
                n_known[i] = len(words) - len(missing)
                logs[i] = known.logs[numbers].sum()  # the last entry, that of missing words, is 0
                rare.append([words[m].decode() for m in missing.tolist()])
                texts.append(np.append(classes, end))
            inside = np.array([within[t].sum() for t in texts])
            yield pd.DataFrame({
                "row": frame["row"], "id": frame["id"], "held_out": frame["held_out"], "n_tokens": [len(t) for t in texts],
                "known": n_known, "logs": logs, "classes": class_score(texts, network) - inside, "rare": rare,
            })

    id_type = rows.schema["id"].dataType.simpleString()
    scored = rows.mapInPandas(
        score, f"row long, id {id_type}, held_out boolean, n_tokens long, known long, logs double, classes double, rare array<string>"
    ).checkpoint()
    uses = scored.select("row", F.explode("rare").alias("word")).groupBy("row", "word").agg(F.count(F.lit(1)).alias("uses"))
    found = uses.join(counts, "word").groupBy("row").agg(
        F.sum("uses").alias("more"), F.sum(F.col("uses") * F.log10(F.col("n") + 1)).alias("more_logs")
    )
    ends = counts.filter(F.col("word") == END).first()
    end_count = ends["n"] if ends else 0
    words = F.col("logs") + F.coalesce("more_logs", F.lit(0.0)) + math.log10(end_count + 1)
    return scored.join(found, "row", "left").select(
        F.col("id").alias(id_col), "held_out", "n_tokens",
        (F.col("known") + F.coalesce("more", F.lit(0)) + F.lit(int(end_count > 0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (words - F.col("n_tokens") * math.log10(tokens + size["words"] + 1)).alias("base_score"),
        (words + F.col("classes")).alias("score"),
    )
