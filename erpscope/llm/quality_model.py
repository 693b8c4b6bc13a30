"""Score text quality with a generalised additive model.

Each feature of a text has a lookup table from its bins to a score, and so have
a few pairs of features. The tables are learnt by boosting: shallow trees are
fitted to one feature after another, in many small rounds, and added to that
feature's table. A text's score is the sum of the entries its bins point to.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erpscope.llm.encoding import text_slices
from erpscope.sources.tables import table_path

# Labelled texts that train the model, at most.
SAMPLE = 20_000
# A text is predicted to be good from this score on.
GOOD_SCORE = 0.7
FEATURES = (
    "log_words", "word_length", "longest_word", "distinct_words", "upper", "digits", "symbols", "marks",
    "non_ascii", "white_space", "log_lines", "line_words", "distinct_lines", "sentence_lines", "distinct_pairs",
)
_UPPER, _DIGITS = slice(65, 91), slice(48, 58)
_SYMBOLS, _MARKS = list(b"#*$%&|<>{}[]\\^~=+@_/"), list(b".,;:!?'\"()-")


def features(text: str | None) -> list[float]:
    """The values of FEATURES for a text; an empty or null text gives zeros."""
    data = (text or "").encode()
    words = data.lower().split()
    if not words:
        return [0.0] * len(FEATURES)
    n, size = len(words), len(data)
    count = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    lines = [l for l in data.split(b"\n") if l.strip()]
    letters = sum(map(len, words))
    return [
        np.log1p(n), letters / n, max(map(len, words)), len(set(words)) / n,
        count[_UPPER].sum() / letters, count[_DIGITS].sum() / letters, count[_SYMBOLS].sum() / letters,
        count[_MARKS].sum() / letters, count[128:].sum() / letters, (size - letters) / size,
        np.log1p(len(lines)), n / len(lines), len(set(lines)) / len(lines),
        sum(l.rstrip()[-1:] in b".?!" for l in lines) / len(lines), len(set(zip(words, words[1:]))) / n,
    ]


def _leaves(gradient: np.ndarray, weight: np.ndarray, depth: int) -> np.ndarray:
    """Value per bin of a tree of the given depth, fitted to per-bin sums."""
    def value(g: np.ndarray, w: np.ndarray) -> np.ndarray:
        return g / (w + 1.0)

    left_g, left_w = np.cumsum(gradient), np.cumsum(weight)
    all_g, all_w = left_g[-1], left_w[-1]
    if depth and len(gradient) > 1:
        g, w = left_g[:-1], left_w[:-1]
        gain = g * value(g, w) + (all_g - g) * value(all_g - g, all_w - w)
        gain[(w < 1) | (all_w - w < 1)] = -np.inf  # too few texts on one side
        cut = int(gain.argmax()) + 1
        if gain[cut - 1] > all_g * value(all_g, all_w) + 1e-9:
            parts = ((gradient[:cut], weight[:cut]), (gradient[cut:], weight[cut:]))
            return np.concatenate([_leaves(*p, depth - 1) for p in parts])
    return np.full(len(gradient), value(all_g, all_w))


def _quarters(gradient: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, float]:
    """(value per cell, gain) of the best split of a pair's grid into four quarters."""
    g, w = gradient.cumsum(0).cumsum(1), weight.cumsum(0).cumsum(1)
    def corners(s: np.ndarray) -> np.ndarray:
        a, rows, cols = s[:-1, :-1], s[:-1, -1:], s[-1:, :-1]
        return np.stack([a, rows - a, cols - a, s[-1, -1] - rows - cols + a])
    cg, cw = corners(g), corners(w)
    gain = (cg**2 / (cw + 1.0)).sum(0)
    i, j = np.unravel_index(gain.argmax(), gain.shape)
    value = (cg / (cw + 1.0))[:, i, j]
    out = np.empty(gradient.shape)
    out[: i + 1, : j + 1], out[: i + 1, j + 1 :], out[i + 1 :, : j + 1], out[i + 1 :, j + 1 :] = value
    return out, float(gain[i, j])


@dataclass
class AdditiveModel:
    """Lookup tables per feature and per pair of features."""

    edges: list[np.ndarray]
    start: float = 0.0
    tables: list[np.ndarray] = field(default_factory=list)
    pair_edges: list[np.ndarray] = field(default_factory=list)
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of features."""
        total = np.full(len(x), self.start)
        for j, table in enumerate(self.tables):
            total += table[np.searchsorted(self.edges[j], x[:, j], "right")]
        for (a, b), table in self.pairs.items():
            total += table[tuple(np.searchsorted(self.pair_edges[j], x[:, j], "right") for j in (a, b))]
        return 1 / (1 + np.exp(-total))


def fit(x: np.ndarray, y: np.ndarray, bins: int = 32, rounds: int = 200, rate: float = 0.1, pairs: int = 5) -> AdditiveModel:
    """Learn the tables from feature rows ``x`` and labels ``y`` of 0 and 1.

    With rows of one label only, or none, every text scores the same.
    """
    cuts = lambda n: [np.unique(np.quantile(c, np.linspace(0, 1, n + 1)[1:-1])) if len(c) else np.zeros(0) for c in x.T]
    model = AdditiveModel(cuts(bins), float(np.log((y.sum() + 0.5) / (len(y) - y.sum() + 0.5))))
    if len(np.unique(y)) < 2:
        return model
    model.pair_edges = cuts(8)
    place = [np.searchsorted(e, c, "right") for e, c in zip(model.edges, x.T)]
    model.tables = [np.zeros(len(e) + 1) for e in model.edges]
    total = np.full(len(y), model.start)

    def sums(at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return np.bincount(at, y - p, size), np.bincount(at, p * (1 - p), size)

    for _ in range(rounds):
        for table, at in zip(model.tables, place):
            step = rate * _leaves(*sums(at, len(table)), depth=2)
            table += step
            total += step[at]
    # The pairs that explain most of what single features leave over.
    coarse = [np.searchsorted(e, c, "right") for e, c in zip(model.pair_edges, x.T)]
    width = [len(e) + 1 for e in model.pair_edges]

    def tree(a: int, b: int) -> tuple[np.ndarray, float]:
        return _quarters(*(s.reshape(width[a], width[b]) for s in sums(coarse[a] * width[b] + coarse[b], width[a] * width[b])))

    usable = [j for j, w in enumerate(width) if w > 1]
    gains = {(a, b): tree(a, b)[1] for a in usable for b in usable if a < b}
    chosen = sorted(gains, key=gains.get, reverse=True)[:pairs]
    model.pairs = {(a, b): np.zeros((width[a], width[b])) for a, b in chosen}
    for _ in range(rounds // 2):
        for (a, b), table in model.pairs.items():
            step = rate * tree(a, b)[0]
            table += step
            total += step[coarse[a], coarse[b]]
    return model


def held_out(doc_id: int) -> bool:
    """Whether a document's label is kept for testing and never learnt from."""
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


def train(docs: DataFrame, labels: DataFrame) -> AdditiveModel:
    """Fit the model to a repeatable sample of at most SAMPLE labelled texts."""
    known = labels.filter("quality IN (0, 1) AND doc_id IS NOT NULL").select("doc_id", "quality")
    known = known.filter(F.crc32(F.col("doc_id").cast("string")) % 4 != 2)
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE)
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for b in batches for p in text_slices(b)):
            rows = [features(t.as_py()) for t in part.column("text")]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(rows, pa.list_(pa.float64())), part.column("quality").cast(pa.int32())], ["doc_id", "x", "y"]
            )

    measured = texts.mapInArrow(measure, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, x array<double>, y int")
    # However often a document is repeated, it counts once.
    rows = measured.groupBy("doc_id").agg(F.min(F.struct("x", "y")).alias("row")).select("row.*").toPandas()
    # Sorted, so that the order in which tasks end changes nothing.
    x = np.array(rows["x"].tolist(), float).reshape(-1, len(FEATURES))
    order = np.lexsort(np.column_stack([x, rows["y"]]).T)
    return fit(x[order], rows["y"].to_numpy(float)[order])


def score_quality(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """``docs`` with ``held_out``, ``score`` (0 to 1) and ``predicted`` (1 from GOOD_SCORE on).

    Only the text counts for the score; an empty or null text has one too. Columns
    of ``docs`` with the name of an added one are replaced.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for b in batches for p in text_slices(b)):
            score = model.score(np.array([features(t.as_py()) for t in part.column("text")], float))
            tested = [held_out(d) for d in part.column("doc_id").to_pylist()]
            added = [pa.array(tested), pa.array(score), pa.array((score >= GOOD_SCORE).astype(np.int32))]
            yield pa.RecordBatch.from_arrays([*part.columns, *added], [*part.schema.names, "held_out", "score", "predicted"])

    docs = docs.drop("held_out", "score", "predicted")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(run, f"{fields}, held_out boolean, score double, predicted int")


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """A quality score for all documents."""
    docs = spark.read.parquet(table_path(tables, "documents")).select("doc_id", "text")
    return score_quality(docs, train(docs, spark.read.parquet(table_path(tables, "labels")))).drop("text")
