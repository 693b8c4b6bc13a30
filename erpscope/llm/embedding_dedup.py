"""Near-duplicate embeddings by product quantisation.

A bounded sample trains coarse centroids and, for the residuals to them, one
codebook per subspace. Every vector is stored in the inverted list of its
nearest centroid and visits all lists whose border lies within half the largest
distance of a link. Of two linked vectors in different lists, at least one is
that close to the border between them, so every link is met.

Only codes travel to all these lists. The distance between two coded vectors
less their quantisation errors is a lower bound, and a vector follows in full
only to lists where that bound lets it link. There, table lookups give its
distance to the quantised members, and pairs that may still reach the threshold
get an exact cosine.

Pairs are never written out: a block of a list returns, for each vector, how
many it links to, and one link to the smallest vector of its group.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erpscope.llm.components import components
from erpscope.llm.storage import written
from erpscope.sources.tables import table_path

# Vectors that train the quantiser, subspaces, and codes of a subspace.
SAMPLE, SUBSPACES, CODES = 20_000, 16, 256
# Vectors of one list, stored or visiting, that one group compares at most (on average).
_BLOCK = 4096
# Exact cosines computed at once.
_AT_ONCE = 1 << 19


def _nearest(x: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Index of the closest centre for every row."""
    half = (centers**2).sum(1) / 2
    return np.concatenate(
        [(x[i : i + 8192] @ centers.T - half).argmax(1) for i in range(0, len(x), 8192)] or [np.zeros(0, int)]
    )


def _kmeans(x: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """Centres of at most ``k`` clusters, started from evenly spaced rows."""
    centers = x[np.unique(np.linspace(0, len(x) - 1, min(k, len(x))).astype(int))].copy()
    for _ in range(rounds):
        own = _nearest(x, centers)
        count = np.bincount(own, minlength=len(centers))
        order = np.argsort(own, kind="stable")
        used = count > 0
        starts = (np.cumsum(count) - count)[used]
        centers[used] = np.add.reduceat(x[order], starts, axis=0) / count[used, None]
    return centers


def _units(vectors: pd.Series) -> np.ndarray:
    """The vectors at length one, in double precision."""
    x = np.stack(vectors.to_numpy()).astype(np.float64)
    # Dividing by the largest component first keeps very large and small vectors exact.
    x /= np.abs(x).max(1)[:, None]
    return x / np.sqrt((x * x).sum(1))[:, None] + 0.0


class Quantiser:
    """Coarse centroids, and codebooks for the residuals to them."""

    def __init__(self, sample: np.ndarray, lists: int) -> None:
        self.centers = _kmeans(sample, lists)
        residual = sample - self.centers[_nearest(sample, self.centers)]
        self.parts = np.array_split(np.arange(sample.shape[1]), min(SUBSPACES, sample.shape[1]))
        self.books = [_kmeans(residual[:, p], CODES) for p in self.parts]

    def probes(self, x: np.ndarray, slack: float) -> tuple[np.ndarray, list[np.ndarray]]:
        """(nearest list of each row, the lists whose border is within ``slack`` of it)."""
        half = (self.centers**2).sum(1) / 2
        homes, visits = [], []
        step = max(1, (1 << 20) // len(half))
        for i in range(0, len(x), step):
            score = x[i : i + step] @ self.centers.T - half
            home = score.argmax(1)
            gap = half[home, None] + half - self.centers[home] @ self.centers.T
            near = score.max(1)[:, None] - score <= slack * np.sqrt(2 * np.maximum(gap, 0))
            near[np.arange(len(home)), home] = True
            homes.append(home)
            visits += [row.nonzero()[0] for row in near]
        return np.concatenate(homes), visits

    def encode(self, x: np.ndarray, home: np.ndarray | int) -> tuple[np.ndarray, np.ndarray]:
        """(codes, distance to the vector that the codes stand for) of members of lists."""
        residual = x - self.centers[home]
        codes = np.stack([_nearest(residual[:, p], b) for p, b in zip(self.parts, self.books)], 1).astype(np.uint8)
        return codes, np.sqrt(((x - self.decode(codes, home)) ** 2).sum(1))

    def decode(self, codes: np.ndarray, home: np.ndarray | int) -> np.ndarray:
        """The vectors that codes stand for."""
        return self.centers[home] + np.concatenate([b[codes[:, j]] for j, b in enumerate(self.books)], 1)

    def distances(self, x: np.ndarray, codes: np.ndarray, home: int) -> np.ndarray:
        """Distances of rows to coded members of a list, from one table per row and subspace."""
        residual = x - self.centers[home]
        total = np.zeros((len(codes), len(x)), np.float32)
        for j, (p, b) in enumerate(zip(self.parts, self.books)):
            own = residual[:, p]
            table = (b**2).sum(1)[:, None] - 2 * b @ own.T + (own**2).sum(1)
            total += table.astype(np.float32)[codes[:, j]]
        return np.sqrt(np.maximum(total, 0)).T


def _may_link(block: pd.DataFrame, quantiser: Quantiser, reach: float) -> pd.DataFrame:
    """Members and visitors of one block of a list that, by their codes, may link in it."""
    codes = np.frombuffer(b"".join(block["codes"]), np.uint8).reshape(len(block), -1)
    decoded = quantiser.decode(codes, block["home"].to_numpy()).astype(np.float32)
    half = (decoded**2).sum(1) / 2
    error, rows = block["error"].to_numpy(), block["row"].to_numpy()
    member = block["member"].to_numpy()
    m, v = np.flatnonzero(member), np.flatnonzero(~member)
    hit = np.zeros(len(block), bool)
    step = max(1, _AT_ONCE // max(1, len(m)))
    for i in range(0, len(v) if len(m) else 0, step):
        some = v[i : i + step]
        squares = 2 * (half[some, None] + half[m] - decoded[some] @ decoded[m].T)
        near = squares <= (reach + error[some, None] + error[m]) ** 2
        near &= rows[some, None] != rows[m]
        hit[some] = near.any(1)
        hit[m] |= near.any(0)
    return block.loc[hit, ["list", "member", "row"]]


def _compare(block: pd.DataFrame, quantiser: Quantiser, reach: float, least: float) -> pd.DataFrame:
    """Links between the members and the visitors of one block of a list."""
    home = int(block["list"].iloc[0])
    x = _units(block["embedding"])
    ids, copies = block["vec_id"].to_numpy(), block["copies"].to_numpy()
    of_members, of_visitors = np.flatnonzero(block["member"]), np.flatnonzero(~block["member"])
    links = np.zeros(len(block), np.int64)
    low = ids.copy()
    if len(of_members) and len(of_visitors):
        m, v = x[of_members], x[of_visitors]
        codes, error = quantiser.encode(m, home)
        # A visitor that the member visits in turn is credited there.
        lists = len(quantiser.centers)
        visitor_home = block["home"].to_numpy()[of_visitors]
        visits = block["visits"].iloc[of_members]
        visited = np.repeat(np.arange(len(m)), visits.map(len)) * lists + np.concatenate(visits.to_numpy())
        found_v, found_m = [], []
        step = max(1, _AT_ONCE // len(m))
        for i in range(0, len(v), step):
            some = v[i : i + step]
            near = quantiser.distances(some, codes, home) <= reach + error
            near &= ids[of_visitors[i : i + step], None] != ids[of_members]
            rows, cols = near.any(1).nonzero()[0], near.any(0).nonzero()[0]
            linked = near[np.ix_(rows, cols)] & (some[rows] @ m[cols].T >= least)
            a, b = linked.nonzero()
            a, b = rows[a] + i, cols[b]
            np.add.at(links, of_visitors[a], copies[of_members[b]])
            one_way = ~np.isin(b * lists + visitor_home[a], visited)
            np.add.at(links, of_members[b[one_way]], copies[of_visitors[a[one_way]]])
            found_v.append(of_visitors[a])
            found_m.append(of_members[b])
        a, b = np.concatenate(found_v), np.concatenate(found_m)
        before = None
        while len(a) and (before is None or (low != before).any()):
            before = low.copy()
            np.minimum.at(low, a, before[b])
            np.minimum.at(low, b, low[a])
    hit = (links > 0) | (low != ids)
    return pd.DataFrame({"vec_id": ids[hit], "links": links[hit], "low": low[hit]})


def _blocks(placed: DataFrame) -> DataFrame:
    """Rows of lists in blocks, where each block of members meets each block of visitors of its list.

    ``placed`` has the columns list, member and row; mb and vb, the numbers of
    the blocks, are added. Lists without members or without visitors go.
    """
    size = placed.groupBy("list").agg(
        *(F.ceil(F.count_if(c) / _BLOCK).cast("int").alias(n)
          for n, c in {"member_blocks": F.col("member"), "visitor_blocks": ~F.col("member")}.items())
    )
    # One row per list, and there are at most SAMPLE / 4 lists.
    sizes = F.broadcast(size.filter("member_blocks > 0 AND visitor_blocks > 0"))
    own = F.pmod(F.xxhash64("row"), F.when(F.col("member"), F.col("member_blocks")).otherwise(F.col("visitor_blocks")))
    others = F.when(F.col("member"), F.col("visitor_blocks")).otherwise(F.col("member_blocks"))
    return (
        placed.join(sizes, "list")
        .withColumn("own", own.cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), others - 1)))
        .withColumn("mb", F.when(F.col("member"), F.col("own")).otherwise(F.col("other")))
        .withColumn("vb", F.when(F.col("member"), F.col("other")).otherwise(F.col("own")))
        .drop("own", "other", "member_blocks", "visitor_blocks")
    )


def _linked(vectors: DataFrame, count: int, least: float) -> DataFrame:
    """(vec_id, n_links, component_id) of ``count`` vectors that all have the same length."""
    reach = math.sqrt(2 - 2 * least) + 1e-3  # the excess covers rounding
    slack = math.sqrt(2 - 2 * least) / 2 + 1e-6
    # The results do not depend on which vectors train the quantiser.
    sample = vectors.sample(min(1.0, SAMPLE / count), seed=1).limit(2 * SAMPLE).select("embedding").toPandas()
    lists = min(math.ceil(2 * math.sqrt(count)), SAMPLE // 4)
    quantiser = Quantiser(np.unique(_units(sample["embedding"]), axis=0), lists)

    def place(frames):
        for frame in frames:
            x = _units(frame.pop("embedding"))
            frame["digest"] = [hashlib.blake2b(row.tobytes(), digest_size=16).digest() for row in x]
            frame["home"], frame["visits"] = quantiser.probes(x, slack)
            codes, frame["error"] = quantiser.encode(x, frame["home"].to_numpy())
            frame["codes"] = [row.tobytes() for row in codes]
            yield frame

    coded = written(
        vectors.select("row", "vec_id", "embedding").mapInPandas(
            place,
            "row long, vec_id long, digest binary, home int, visits array<int>, error float, codes binary",
        ),
        "coded-vectors",
    )
    # Equal vectors are compared once, under the smallest vec_id.
    place_of = F.first(F.struct("row", "home", "visits", "error", "codes"))
    distinct = written(
        coded.groupBy("digest").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"), place_of.alias("p"))
        .select("digest", "vec_id", "copies", "p.*"),
        "distinct-vectors",
    )
    code = ["row", "home", "error", "codes"]
    everywhere = distinct.select(F.col("home").alias("list"), F.lit(True).alias("member"), *code).union(
        distinct.select(F.explode("visits").alias("list"), F.lit(False), *code)
    )
    near = written(
        _blocks(everywhere).groupBy("list", "mb", "vb").applyInPandas(
            lambda block: _may_link(block, quantiser, reach), "list int, member boolean, row long"
        ).distinct(),
        "lists-to-visit",
    )
    # Only these vectors travel in full, to the lists where they may have a link.
    visiting = (
        _blocks(near)
        .join(distinct.select("row", "vec_id", "copies", "home", "visits"), "row")
        .join(vectors.select("row", "embedding"), "row")
    )
    found = written(
        visiting.groupBy("list", "mb", "vb").applyInPandas(
            lambda block: _compare(block, quantiser, reach, least), "vec_id long, links long, low long"
        ),
        "vector-links",
    )
    groups = components(found.select("vec_id", "low"))
    links = found.groupBy(F.col("vec_id").alias("node")).agg(F.sum("links").alias("links"))
    result = written(
        distinct.join(links, distinct["vec_id"] == links["node"], "left").drop("node")
        .join(groups, F.col("vec_id") == groups["node"], "left")
        .select(
            "digest",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "vec_id").alias("component_id"),
        ),
        "vector-groups",
    )
    return coded.select("vec_id", "digest").join(result, "digest").select("vec_id", "n_links", "component_id")


def similar_vectors(vectors: DataFrame, least: float = 0.95) -> DataFrame:
    """One row per vector: vec_id, n_links, component_id, kept.

    Vectors link if their cosine, in double precision, is at least ``least``.
    n_links counts the other vectors linked directly, component_id is the
    smallest vec_id that links lead to, and kept marks that vector itself.
    Null and zero vectors and vectors with a null or non-finite component have
    no links, and only vectors of equal length link. Neither do vectors without
    vec_id link, and they are kept. Each row gives one row; different vectors under
    one vec_id do not link with each other. Other columns are ignored.
    """
    sound = (
        F.col("vec_id").isNotNull()
        & ~F.exists("embedding", lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
        & F.exists("embedding", lambda c: c != 0)
    )
    # Vectors that cannot link have no size.
    stored = written(
        vectors.select("vec_id", "embedding", F.when(sound, F.size("embedding")).alias("size"))
        .withColumn("row", F.monotonically_increasing_id()),
        "vectors",
    )
    # A vector that is the only one of its length has nothing to link to.
    counts = {r["size"]: r["count"] for r in stored.groupBy("size").count().filter("size IS NOT NULL AND count > 1").collect()}
    alone = ~F.coalesce(F.col("size").isin(list(counts)), F.lit(False))
    found = stored.filter(alone).select(
        "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id")
    )
    for size, count in sorted(counts.items()):
        found = found.union(_linked(stored.filter(F.col("size") == size), count, least))
    return found.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def near_duplicate_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Links and groups of all embeddings with a cosine of at least 0.95."""
    return similar_vectors(spark.read.parquet(table_path(tables, "embeddings")))
