"""Approximate nearest neighbours with an inverted multi-index.

The two halves of every vector are quantised on their own, so k centroids per half
make k * k cells.  A query visits cells by the summed distance of its halves to
their centroids, taken from a heap, until it has seen enough vectors; these are
ranked by their exact distance.  Among the vectors that the centroids were learned
from, those in the visited cells bound the distance of the last neighbour, so most
others never leave their task.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from boxtally.llm.rows import map_last_column, written
from boxtally.sources.tables import read_table

QUERY_BATCH = 128


@dataclass
class MultiIndex:
    """Centroids of both halves, vectors per cell, and the sample they come from: bounded by centroids and sample size."""

    left: np.ndarray
    right: np.ndarray
    points: np.ndarray
    ids: list[list[int]]
    sizes: np.ndarray

    def __post_init__(self):
        self.places = self.cells(self.points)

    def cells(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        half = self.left.shape[1]
        return nearest(vectors[:, :half], self.left), nearest(vectors[:, half:], self.right)

    def limit(self, query: np.ndarray, cells: dict[int, list[int]], k: int) -> float:
        """The distance within which the cells hold k ids at least, as far as the sample tells."""
        visited = np.zeros(self.sizes.shape, dtype=bool)
        for left, rights in cells.items():
            visited[left, rights] = True
        inside = np.flatnonzero(visited[self.places])
        near = closest(query, self.points[inside], [self.ids[i] for i in inside], k)
        return near[-1]["score"] if len(near) == k else float("inf")

    def visit(self, query: np.ndarray, wanted: int) -> dict[int, list[int]]:
        """Right centroids by left centroid: the nearest cells that together hold `wanted` vectors, or all filled ones."""
        half = self.left.shape[1]
        a = ((self.left - query[:half]) ** 2).sum(axis=1)
        b = ((self.right - query[half:]) ** 2).sum(axis=1)
        by_a, by_b = a.argsort(kind="stable").tolist(), b.argsort(kind="stable").tolist()
        a, b, sizes = a[by_a].tolist(), b[by_b].tolist(), self.sizes
        heap, cells, found = [(a[0] + b[0], 0, 0)], {}, 0
        while heap and found < wanted:
            _, i, j = heapq.heappop(heap)
            if size := sizes[by_a[i], by_b[j]]:
                cells.setdefault(by_a[i], []).append(by_b[j])
                found += size
            if j + 1 < len(b):
                heapq.heappush(heap, (a[i] + b[j + 1], i, j + 1))
            if j == 0 and i + 1 < len(a):
                heapq.heappush(heap, (a[i + 1] + b[0], i + 1, 0))
        return cells


def closest(query: np.ndarray, points: np.ndarray, ids, k: int, limit: float = np.inf) -> list[dict]:
    """The k nearest ids within the limit, by distance and then id; every point has one or more ids."""
    distances = np.sqrt(((points - query) ** 2).sum(axis=1))
    if len(distances) > k:
        limit = min(limit, np.partition(distances, k - 1)[k - 1])
    found = sorted((float(distances[i]), key) for i in np.flatnonzero(distances <= limit) for key in ids[i])
    return [{"score": score, "id": key} for score, key in found[:k]]


def nearest(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((centroids ** 2).sum(axis=1) - 2 * points @ centroids.T).argmin(axis=1)


def k_means(points: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    centroids = points[np.random.default_rng(1).choice(len(points), min(k, len(points)), replace=False)]
    for _ in range(rounds):
        member = nearest(points, centroids)
        sums = np.zeros_like(centroids)
        np.add.at(sums, member, points)
        counts = np.bincount(member, minlength=len(centroids))[:, None]
        centroids = np.where(counts > 0, sums / np.maximum(counts, 1), centroids)
    return centroids


def usable(vector: str):
    """Whether a vector has finite components only, not all zero."""
    ok = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, ok) & F.exists(vector, lambda x: x != 0), F.lit(False))


def distinct_vectors(vectors: DataFrame, k: int) -> DataFrame:
    """One row per distinct vector of (id, vector): ids, its k + 1 smallest, which are all that a result can show."""
    turn = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    return vectors.withColumn("turn", turn).where(F.col("turn") <= k + 1).groupBy("vector").agg(
        F.sort_array(F.collect_list("id")).alias("ids"))


def fit_index(distinct: DataFrame, sample: int, centroids: int) -> MultiIndex:
    """Centroids of both halves, learned from at most `sample` vectors."""
    rows = distinct.select("vector", "ids").orderBy(F.xxhash64("vector")).limit(sample).collect()
    points = np.array([r.vector for r in rows], dtype=float)
    half = points.shape[1] // 2
    left, right = k_means(points[:, :half], centroids), k_means(points[:, half:], centroids)
    return MultiIndex(left, right, points, [r.ids for r in rows], np.zeros((len(left), len(right)), int))


def left_blocks(index: MultiIndex):
    """Function of Arrow batches (ids, vector) that puts vectors with one left centroid together."""
    def run(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            points, ids = np.array(batch.column(1).to_pylist(), dtype=float), batch.column(0).to_pylist()
            left, right = index.cells(points)
            groups = [np.flatnonzero(left == at) for at in np.unique(left)]
            yield pa.RecordBatch.from_arrays([
                pa.array([int(left[g[0]]) for g in groups], pa.int32()),
                pa.array([right[g].tolist() for g in groups], pa.list_(pa.int32())),
                pa.array([[ids[i] for i in g] for g in groups], pa.list_(pa.list_(pa.int64()))),
                pa.array([points[g].tobytes() for g in groups], pa.binary())], names=["left", "rights", "ids", "points"])

    return run


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, key: str = "vec_id", vector: str = "embedding", k: int = 10,
                       share: float = 0.35, sample: int = 10_000, centroids: int = 256) -> DataFrame:
    """The k nearest vectors found for every query: query_id, rank (from 1), key, score (Euclidean distance).

    `queries` has the same columns; a query's own key is not among its results.
    Null, empty and all-zero vectors, and those with a null or non-finite
    component, take no part.  Vectors of each length are compared among themselves,
    with an index of their own.  Ties go to the smaller key.  Equal vectors share one entry of the index.  The nearest cells
    that hold `share` of all distinct vectors are ranked exactly for every query;
    vectors with clusters reach the same recall with a far smaller share.
    """
    spark = vectors.sparkSession
    clean = lambda frame: frame.where(usable(vector)).select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"))
    found = spark.createDataFrame([], f"query_id long, rank int, {key} long, score double")
    # Embeddings come in few lengths, mostly in one.
    for length in sorted(r.n for r in clean(vectors).select(F.size("vector").alias("n")).distinct().collect()):
        same = F.size("vector") == length
        found = found.union(same_length_neighbours(clean(vectors).where(same), clean(queries).where(same), key, k, share, sample, centroids))
    return found


def same_length_neighbours(vectors: DataFrame, queries: DataFrame, key: str, k: int, share: float, sample: int, centroids: int) -> DataFrame:
    """The neighbours of queries (id, vector) among vectors (id, vector) of their length."""
    spark = vectors.sparkSession
    distinct = written(distinct_vectors(vectors, k), "distinct-vectors")
    index = fit_index(distinct, sample, centroids)
    entries = written(distinct.select("ids", "vector").mapInArrow(
        left_blocks(index), "left int, rights array<int>, ids array<array<long>>, points binary"), "vector-cells")
    for left, right, n in entries.select("left", F.explode("rights").alias("right")).groupBy("left", "right").count().collect():
        index.sizes[left, right] = n
    shared, wanted = spark.sparkContext.broadcast(index), max(k + 1, int(np.ceil(share * index.sizes.sum())))
    asked = written(queries, "vector-queries")
    queried = asked.groupBy("vector").agg(F.min("id").alias("ask"))

    def visit(vector):
        query, index = np.array(vector, dtype=float), shared.value
        cells = index.visit(query, wanted)
        return query.tobytes(), index.limit(query, cells, k + 1), [{"left": a, "rights": b} for a, b in cells.items()]

    # A query meets many blocks of vectors; as bytes it is not unpacked number by number at each.
    visits = written(map_last_column(queried.select("ask", "vector"), lambda: visit,
                                     "query binary, limit double, cells array<struct<left:int,rights:array<int>>>"), "vector-visits")
    batches = F.greatest(F.lit(1), F.ceil(F.lit(visits.count() / QUERY_BATCH))).cast("int")
    calls = visits.select("ask", "query", "limit", F.explode("cells").alias("cell")).groupBy(
        F.col("cell.left").alias("left"), F.pmod(F.xxhash64("ask"), batches).alias("batch")).agg(
        F.collect_list(F.struct("ask", "query", "limit", "cell.rights")).alias("queries"))

    def rank(pair):
        points = np.frombuffer(pair["points"]).reshape(len(pair["rights"]), -1)
        rights, found = np.array(pair["rights"]), []
        for query in pair["queries"]:
            at = np.flatnonzero(np.isin(rights, query["rights"]))
            near = closest(np.frombuffer(query["query"]), points[at], [pair["ids"][i] for i in at], k + 1, query["limit"])
            found += [{"ask": query["ask"], **one} for one in near]
        return (found,)

    ranked = map_last_column(calls.join(entries, "left").select("left", F.struct("queries", "rights", "points", "ids").alias("pair")),
                             lambda: rank, "found array<struct<ask:long,score:double,id:long>>")
    near = ranked.select(F.explode("found").alias("f")).select("f.ask", F.struct("f.score", "f.id").alias("found"))
    turn = F.row_number().over(Window.partitionBy("ask").orderBy("found.score", "found.id"))
    near = near.withColumn("turn", turn).where(F.col("turn") <= k + 1).groupBy("ask").agg(
        F.sort_array(F.collect_list("found")).alias("found"))
    answers = asked.join(queried, "vector").select("id", "ask").join(near, "ask").select(
        F.col("id").alias("query_id"), F.slice(F.filter("found", lambda f: f["id"] != F.col("id")), 1, k).alias("found"))
    return answers.select("query_id", F.posexplode("found").alias("at", "near")).select(
        "query_id", (F.col("at") + 1).alias("rank"), F.col("near.id").alias(key), F.col("near.score").alias("score"))


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    vectors = read_table(spark, sf_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 100 == 0))
