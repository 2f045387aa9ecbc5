"""K-means on whole numbers, in built-in expressions only.

Vectors are scaled and rounded down to integers, so every sum is exact and the
result doesn't depend on how the rows are spread.  Distances to the centroids, which
stand in the plan as constant arrays, are taken with array functions; a round ends
with one sum per component and cluster, added up in each task before the shuffle.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boxtally.llm.rows import written
from boxtally.sources.tables import read_table

# Largest scaled component whose squared distances still fit a 64-bit number in vectors of up to 512 components.
LARGEST = 2**26


def integer_vectors(vectors: DataFrame, key: str, vector: str, length: int, scale: int) -> DataFrame:
    """(key, v): components as floor(scale * x) for vectors of `length` usable components."""
    ok = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double") * scale) < LARGEST)
    return vectors.where((F.size(vector) == length) & F.forall(vector, ok)).select(
        F.col(key).alias(key), F.transform(vector, lambda x: F.floor(x.cast("double") * scale)).alias("v"))


def nearest(centroids: list[list[int]]) -> Column:
    """(distance, cluster) of the centroid with the smallest squared distance to v; ties go to the smaller number."""
    def entry(number: int, centroid: list[int]) -> Column:
        constant = F.expr("array(" + ",".join(f"{x}L" for x in centroid) + ")")
        squares = F.zip_with("v", constant, lambda x, c: (x - c) * (x - c))
        return F.struct(F.aggregate(squares, F.lit(0).cast("long"), lambda total, s: total + s).alias("distance"),
                        F.lit(number).alias("cluster"))

    return F.array_min(F.array(*[entry(n, c) for n, c in enumerate(centroids)]))


def moved(points: DataFrame, centroids: list[list[int]]) -> list[list[int]]:
    """Every centroid at the mean, rounded down, of its vectors; one without vectors stays."""
    sums = [F.sum(F.get("v", F.lit(i))).alias(f"s{i}") for i in range(len(centroids[0]))]
    # One row per centroid.
    rows = points.select("v", nearest(centroids)["cluster"].alias("cluster")).groupBy("cluster").agg(
        F.count(F.lit(1)).alias("n"), *sums).collect()
    found = {r.cluster: [total // r.n for total in r[2:]] for r in rows}
    return [found.get(number, old) for number, old in enumerate(centroids)]


def cluster_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", length: int = 64, clusters: int = 40,
                    rounds: int = 5, scale: int = 256, seed: int = 2) -> DataFrame:
    """Per vector: key, cluster, distance (squared), cluster_inertia, inertia, centroid_sha256.

    Centroids start at the vectors whose key, written after the seed, has the
    smallest SHA-256.  Null vectors, vectors of another length and those with a null,
    non-finite or huge component (scaled, 2^26 or more) take no part.  Repeated rows
    count, and are returned, each time; with fewer vectors than `clusters`, each is a
    centroid.  An empty table gives an empty result.  Other columns are ignored.
    """
    spark = vectors.sparkSession
    points = written(integer_vectors(vectors, key, vector, length, scale), "integer-vectors")
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")), 256)
    centroids = [r.v for r in points.orderBy(order.asc_nulls_last(), "v").limit(clusters).collect()]
    if not centroids:
        return points.select(key, *[F.lit(None).cast(t).alias(c) for c, t in (
            ("cluster", "int"), ("distance", "long"), ("cluster_inertia", "long"), ("inertia", "long"),
            ("centroid_sha256", "string"))])
    for _ in range(rounds):
        centroids = moved(points, centroids)
    assigned = written(points.select(key, nearest(centroids).alias("n")).select(key, "n.cluster", "n.distance"), "vector-clusters")
    sums = {r.cluster: r.total for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    digest = lambda centroid: hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest()
    facts = spark.createDataFrame([(n, total, sum(sums.values()), digest(centroids[n])) for n, total in sums.items()],
                                  "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    # One row per centroid, so it may be broadcast at any size of the input.
    return assigned.join(F.broadcast(facts), "cluster").select(
        key, "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def embedding_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Forty clusters of the embeddings, to balance or inspect a corpus by topic."""
    return cluster_vectors(read_table(spark, sf_dir, "embeddings"))
