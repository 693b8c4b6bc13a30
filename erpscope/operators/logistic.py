"""Logistic regression with a squared penalty, for one or many models at once.

Features are numbers and categories; a category gives one indicator per level
but the first. Features are standardised, weights w and intercept b minimise
0.5 |w|^2 plus the summed log-loss. Rows keep their few raw values: each Newton
step is one Spark aggregate of gradient and Hessian entries over all models,
and only entries of levels that occur together exist. So neither the number of
rows nor that of levels is limited, and all that reaches the driver is one row
per pair of features.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Up to this many features the Newton system is solved directly, above it by
# conjugate gradients, which need no dense matrix.
_DIRECT = 1000
_MOST_STEPS = 60


@dataclass
class LogisticModel:
    """Features in order: ``numbers``, then the indicators of ``levels`` without each first level."""

    numbers: list[str]
    levels: dict[str, list[str]]
    mean: np.ndarray
    std: np.ndarray
    weights: np.ndarray = field(default_factory=lambda: np.zeros(0))
    intercept: float = 0.0

    def raw(self, weights: np.ndarray, intercept: float) -> np.ndarray:
        """Weights for features that are not standardised, and the intercept last."""
        own = weights * self._scale
        return np.append(own, intercept - own @ self.mean)

    @property
    def _scale(self) -> np.ndarray:
        return np.divide(1.0, self.std, out=np.zeros(len(self.std)), where=self.std > 0)

    def entries(self, rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
        """(features, values) that are not zero: numbers, one level per category, and 1 for the intercept."""
        last = len(self.mean)
        places = [np.full(len(rows), i) for i in range(len(self.numbers))]
        values = [rows[c].to_numpy(float) for c in self.numbers]
        first = len(self.numbers)
        for column, own in self.levels.items():
            code = pd.Index(own).get_indexer(rows[column]) - 1
            places.append(np.where(code >= 0, first + code, last))
            values.append((code >= 0).astype(float))
            first += max(len(own) - 1, 0)
        return np.array([*places, np.full(len(rows), last)]), np.array([*values, np.ones(len(rows))])

    def newton_step(self, theta: np.ndarray, i: np.ndarray, j: np.ndarray, hessian: np.ndarray, gradient: np.ndarray) -> np.ndarray:
        """The step from ``theta``, given sums over rows for features that are not standardised."""
        scale, n = self._scale, len(self.mean)
        slope = np.append((gradient[:n] - self.mean * gradient[n]) * scale + theta[:n], gradient[n])
        mirrored = i != j
        i, j, hessian = np.append(i, j[mirrored]), np.append(j, i[mirrored]), np.append(hessian, hessian[mirrored])
        if n <= _DIRECT:
            dense = np.zeros((n + 1, n + 1))
            np.add.at(dense, (i, j), hessian)
            turn = np.diag(np.append(scale, 1.0))
            turn[n, :n] = -self.mean * scale
            return np.linalg.solve(turn.T @ dense @ turn + np.diag(np.append(np.ones(n), 0.0)), slope)

        def product(v: np.ndarray) -> np.ndarray:
            own = v[:n] * scale
            own = np.append(own, v[n] - own @ self.mean)
            out = np.bincount(i, hessian * own[j], n + 1)
            return np.append((out[:n] - self.mean * out[n]) * scale + v[:n], out[n])

        return _conjugate_gradients(product, slope)


def _conjugate_gradients(product, wanted: np.ndarray) -> np.ndarray:
    """x with product(x) = wanted, for a positive definite product."""
    x, left = np.zeros(len(wanted)), wanted.copy()
    way, size = left.copy(), left @ left
    enough = size * 1e-24
    for _ in range(10 * len(wanted)):
        if size <= enough:
            break
        moved = product(way)
        length = size / (way @ moved)
        x += length * way
        left -= length * moved
        size, before = left @ left, size
        way = left + size / before * way
    return x


def category_levels(rows: DataFrame, key: str, categories: list[str]) -> dict[str, dict[str, dict[str, int]]]:
    """Rows per level of each category in code-point order, for each value of ``key``. Nulls are no level."""
    if not categories:
        return defaultdict(dict)
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("c"), F.col(c).alias("v")) for c in categories])).alias("p")
    found = rows.select(F.col(key).alias("k"), pairs).filter("p.v IS NOT NULL").groupBy("k", "p.c", "p.v").count().collect()
    levels: dict = defaultdict(lambda: {c: {} for c in categories})
    for k, column, value, n in sorted(found, key=lambda r: (r[0], r[2])):
        levels[k][column][value] = n
    return dict(levels)


def measure(
    rows: DataFrame, key: str, numbers: list[str], categories: list[str], levels: dict[str, dict[str, list[str]]] | None = None
) -> dict[str, LogisticModel]:
    """Unfitted models with mean and population deviation of each feature over ``rows``, by ``key``.

    ``levels`` may name levels beyond those of ``rows``.
    """
    counts = category_levels(rows, key, categories)
    stats = rows.groupBy(key).agg(
        F.count("*").alias("n"), *[F.avg(c).alias(f"mean_{c}") for c in numbers], *[F.stddev_pop(c).alias(f"std_{c}") for c in numbers]
    )
    models = {}
    for r in stats.collect():
        own = {c: list((levels or counts)[r[key]][c]) for c in categories}
        share = np.array([counts[r[key]][c].get(v, 0) / r["n"] for c in categories for v in own[c][1:]])
        models[r[key]] = LogisticModel(
            numbers, own, np.append([r[f"mean_{c}"] for c in numbers], share),
            np.append([r[f"std_{c}"] for c in numbers], np.sqrt(share * (1 - share))),
        )
    return models


def _sums(rows: DataFrame, key: str, label: str, raw: dict[str, tuple[LogisticModel, np.ndarray]]) -> DataFrame:
    """(model, i, j, value): Hessian entries for i <= j, the gradient at j = n + 1, the loss at i = j = n + 1."""

    def partial(batches):
        total: dict[str, pd.Series] = {}
        for batch in batches:
            for k, own in batch.groupby(key):
                if k not in raw:
                    continue
                model, weights = raw[k]
                places, values = model.entries(own)
                y, n = own[label].to_numpy(float), len(weights)
                score = (weights[places] * values).sum(0)
                chance = 1 / (1 + np.exp(-score))
                curve = chance * (1 - chance)
                at, sums = [places * (n + 1) + n], [values * (chance - y)]
                for a in range(len(places)):
                    at.append(places[a] * (n + 1) + places[a:])
                    sums.append(curve * values[a] * values[a:])
                at, where = np.unique(np.concatenate([a.ravel() for a in at]), return_inverse=True)
                found = pd.Series(np.bincount(where, np.concatenate([s.ravel() for s in sums])), at)
                found.loc[n * (n + 1) + n] = (np.logaddexp(0, score) - y * score).sum()
                total[k] = found.add(total[k], fill_value=0) if k in total else found
        for k, found in total.items():
            n = len(raw[k][1])
            yield pd.DataFrame({"model": k, "i": found.index // (n + 1), "j": found.index % (n + 1), "value": found.to_numpy()})

    columns = next(iter(raw.values()))[0]
    used = rows.select(key, label, *columns.numbers, *columns.levels)
    entries = used.mapInPandas(partial, "model string, i long, j long, value double")
    return entries.groupBy("model", "i", "j").agg(F.sum("value").alias("value"))


def fit(rows: DataFrame, models: dict[str, LogisticModel], key: str, label: str) -> None:
    """Set weights and intercept of every model to the optimum over its ``rows`` (label 0 or 1).

    ``rows`` is read once per Newton step, so it should come from files. A
    step that makes the objective worse is halved.
    """
    theta = {k: np.zeros(len(m.mean) + 1) for k, m in models.items()}
    best: dict[str, tuple[float, np.ndarray]] = {}
    for _ in range(_MOST_STEPS):
        if not theta:
            return
        raw = {k: (models[k], models[k].raw(t[:-1], t[-1])) for k, t in theta.items()}
        found = _sums(rows, key, label, raw).toPandas()
        for k, own in found.groupby("model"):
            model, now = models[k], theta[k]
            n = len(now)
            i, j, value = own["i"].to_numpy(), own["j"].to_numpy(), own["value"].to_numpy()
            objective = value[i == n].sum() + 0.5 * now[:-1] @ now[:-1]
            if k in best and objective > best[k][0] * (1 + 1e-12):
                theta[k] = (now + best[k][1]) / 2
                continue
            best[k] = objective, now
            gradient = np.bincount(i[(j == n) & (i < n)], value[(j == n) & (i < n)], n)
            inner = j < n
            step = model.newton_step(now, i[inner], j[inner], value[inner], gradient)
            theta[k] = now - step
            if np.abs(step).max() <= 1e-9 * max(1.0, np.abs(now).max()):
                model.weights, model.intercept = theta[k][:-1], float(theta[k][-1])
                del theta[k]
    raise RuntimeError(f"no optimum after {_MOST_STEPS} steps for {sorted(theta)}")


def score(rows: DataFrame, models: dict[str, LogisticModel], key: str) -> DataFrame:
    """``rows`` with ``probability`` of label 1 and ``prediction`` (1 above 0.5).

    Both are null if a feature is null or a category has a level unknown to the model.
    """
    spark = rows.sparkSession
    columns = next(iter(models.values()))
    raw = {k: m.raw(m.weights, m.intercept).tolist() for k, m in models.items()}
    bases = [(k, own[-1], own[: len(columns.numbers)]) for k, own in raw.items()]
    base = spark.createDataFrame(bases, "_model string, _constant double, _numbers array<double>")
    total = F.col("_constant")
    for i, c in enumerate(columns.numbers):
        total = total + F.col("_numbers")[i] * F.col(c)
    scored = rows.join(F.broadcast(base), F.col(key) == F.col("_model"), "left").drop("_model")  # one row per model
    first = {k: len(m.numbers) for k, m in models.items()}
    for c in columns.levels:
        weights = []
        for k, m in models.items():
            own = m.levels[c]
            weights += zip([k] * len(own), own, [0.0, *raw[k][first[k] : first[k] + len(own) - 1]])
            first[k] += max(len(own) - 1, 0)
        table = spark.createDataFrame(weights, f"_of string, _level string, `_weight_{c}` double")
        same = (F.col(key) == F.col("_of")) & (F.col(c) == F.col("_level"))
        scored = scored.join(table, same, "left").drop("_of", "_level")
        total = total + F.col(f"_weight_{c}")
    return scored.select(*rows.columns, (1 / (1 + F.exp(-total))).alias("probability")).withColumn(
        "prediction", (F.col("probability") > 0.5).cast("int")
    )
