"""Exact nearest vectors by inner product with a pivot-distance index.

Vectors are keyed by their nearest pivot and their distance from it, in annuli of
equal counts around each pivot. A query q scores at most q.p + |q| r with any
vector at distance r from pivot p, and the triangle inequality also bounds the
distance between q and an annulus. A query first searches the annuli with the
best bounds; its k-th score so far then rules out every annulus whose bound is lower,
and only the others are searched.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.session import new_run_dir

BLOCK_ROWS = 4096


def matrix(values: pd.Series) -> np.ndarray:
    """Vectors of equal length as rows."""
    return np.array(values.tolist(), np.int64).reshape(len(values), -1)


def whole_numbers(vector: Column, scale: int = 1024) -> Column:
    """Components as floor(scale * x); null for a vector with a null or non-finite component."""
    usable = vector.isNotNull() & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long")))


def choose_pivots(vectors: DataFrame, pivots: int, sample: int) -> np.ndarray:
    """Pivots far from each other, from the ``sample`` vectors whose ids hash lowest."""
    rows = vectors.orderBy(F.xxhash64("id"), "id").limit(sample).select("v").toPandas()
    if not len(rows):
        return np.zeros((0, 0), np.int64)
    found = np.unique(matrix(rows["v"]), axis=0).astype(float)
    chosen, far = [0], ((found - found[0]) ** 2).sum(1)
    while len(chosen) < min(pivots, len(found)):
        chosen.append(int(far.argmax()))
        far = np.minimum(far, ((found - found[chosen[-1]]) ** 2).sum(1))
    return found[chosen]


def build_index(vectors: DataFrame, centres: np.ndarray, annuli: int) -> DataFrame:
    """Vectors (``id``, ``v``) with ``pivot``, ``distance``, ``norm`` and ``annulus``."""
    def key(batches):
        for part in batches:
            v = matrix(part["v"]).astype(float)
            squares = (v ** 2).sum(1)
            apart = np.maximum(squares[:, None] + (centres ** 2).sum(1) - 2 * v @ centres.T, 0)
            part["pivot"] = apart.argmin(1).astype("int32")
            part["distance"] = np.sqrt(((v - centres[part["pivot"]]) ** 2).sum(1))
            part["norm"] = np.sqrt(squares)
            yield part

    keyed = vectors.mapInPandas(key, "id long, v array<long>, pivot int, distance double, norm double")
    cuts = keyed.groupBy("pivot").agg(F.percentile_approx(
        "distance", [i / annuli for i in range(1, annuli)], 1000).alias("cuts"))
    return keyed.join(F.broadcast(cuts), "pivot").withColumn(  # one row for each pivot
        "annulus", F.size(F.filter("cuts", lambda c: c < F.col("distance")))).drop("cuts")


def bounds(queries: np.ndarray, centres: np.ndarray, rings: pd.DataFrame) -> np.ndarray:
    """Highest inner product that each query can have with a vector of each annulus."""
    p = centres[rings["pivot"]]
    size = np.sqrt((queries ** 2).sum(1))[:, None]
    apart = np.sqrt(np.maximum(size ** 2 + (p ** 2).sum(1) - 2 * queries @ p.T, 0))
    low, high = rings["low"].to_numpy(), rings["high"].to_numpy()
    gap = np.maximum(0, np.maximum(apart - high, low - apart))
    by_distance = (size ** 2 + rings["norm"].to_numpy() ** 2 - gap ** 2) / 2
    return np.minimum(np.minimum(queries @ p.T + size * high, size * rings["norm"].to_numpy()), by_distance) + 1


def search(blocks: DataFrame, wanted: DataFrame, k: int) -> DataFrame:
    """Best ``k`` of each wanted (``query_id``, ``q``, ``ring``) in each block of its annulus."""
    def best(vectors: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        out = {"query_id": [], "vec_id": [], "score": []}
        if len(vectors) and len(queries):
            vectors = vectors.sort_values("id")
            ids, v = vectors["id"].to_numpy(), matrix(vectors["v"])
            for start in range(0, len(queries), 256):
                part = queries.iloc[start:start + 256]
                # Whole numbers stay exact in double precision up to 2**53.
                scores = (matrix(part["q"]).astype(float) @ v.T.astype(float)).astype(np.int64)
                for query, row in zip(part["query_id"], scores):
                    row = np.where(ids == query, np.iinfo(np.int64).min, row)
                    top = np.argsort(-row, kind="stable")[:k]
                    top = top[ids[top] != query]
                    out["query_id"] += [query] * len(top)
                    out["vec_id"] += ids[top].tolist()
                    out["score"] += row[top].tolist()
        return pd.DataFrame(out)

    asked = wanted.join(F.broadcast(blocks_of(blocks)), "ring").select(
        "ring", F.explode("numbers").alias("block"), "share", "query_id", "q")
    # A large number of queries is dealt in shares, each of which meets the block in a task of its own.
    shares = asked.select("ring", "block", F.col("share").alias("part")).distinct()
    return blocks.join(shares, ["ring", "block"]).select(
        "id", "v", F.col("ring").alias("r"), F.col("block").alias("b"), F.col("part").alias("s")).groupBy("r", "b", "s").cogroup(
        asked.groupBy("ring", "block", "share")).applyInPandas(best, "query_id long, vec_id long, score long")


def blocks_of(blocks: DataFrame) -> DataFrame:
    """Block numbers of each annulus: one row for each annulus, whatever the number of vectors."""
    return blocks.groupBy("ring").agg(F.collect_set("block").alias("numbers"))


def top_k(vectors: DataFrame, is_query: Column, k: int = 10, pivots: int = 32, annuli: int = 4,
          sample: int = 10_000, scale: int = 1024, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` vectors with the highest inner products for every row that ``is_query`` marks.

    Components count as floor(scale * x). Returns ``query_id``, ``rank`` (from 1),
    ``vec_id`` and ``score``, ties to the smaller id, fewer than ``k`` rows if there are
    fewer other vectors. Null vectors, those with a null or non-finite component
    and those of another length than most take no part. Ids must be unique; other
    columns are ignored. Only pivots come from the ``sample``; every vector is
    indexed and every result is exact.
    """
    spark, folder = vectors.sparkSession, new_run_dir(vectors.sparkSession, "vector-index")
    usable = vectors.select(F.col(vec_id).cast("long").alias("id"), is_query.alias("asks"),
                            whole_numbers(F.col(vector), scale).alias("v")).where("size(v) > 0")
    length = usable.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    usable = usable.where(F.size("v") == (length["n"] if length else 0))
    centres = choose_pivots(usable, pivots, sample)
    build_index(usable.select("id", "v"), centres, annuli).write.parquet(f"{folder}/index")
    index = spark.read.parquet(f"{folder}/index").withColumn("ring", F.col("pivot") * annuli + F.col("annulus"))
    # One row for each annulus, pivots * annuli at most.
    rings = index.groupBy("ring", "pivot").agg(
        F.min("distance").alias("low"), F.max("distance").alias("high"), F.max("norm").alias("norm"),
        F.count("*").alias("n")).orderBy("ring").toPandas()
    count = F.element_at(F.create_map(*(F.lit(int(x)) for r in rings.itertuples() for x in (r.ring, r.n))), F.col("ring")
                         ) if len(rings) else F.lit(1)
    blocks = index.select("id", "v", "ring", F.pmod(F.xxhash64("id"), F.ceil(count / BLOCK_ROWS)).alias("block"))
    queries = index.join(usable.where("asks").select("id"), "id", "left_semi").select(F.col("id").alias("query_id"), F.col("v").alias("q"))
    queries = queries.withColumn("share", F.pmod(F.xxhash64("query_id"), F.lit(queries.count() // BLOCK_ROWS + 1)))

    def ask(first: bool):
        def run(batches):
            for part in batches:
                if not len(part):
                    continue
                best = bounds(matrix(part["q"]).astype(float), centres, rings)
                order = np.argsort(-best, axis=1, kind="stable")
                before = np.cumsum(rings["n"].to_numpy()[order], axis=1) - rings["n"].to_numpy()[order]
                early = np.zeros(best.shape, bool)
                np.put_along_axis(early, order, before <= k, axis=1)  # enough for k others
                chosen = early if first else ~early & (best >= part["floor"].to_numpy()[:, None])
                row, ring = np.nonzero(chosen)
                out = part[["query_id", "q", "share"]].iloc[row].copy()
                out["ring"] = rings["ring"].to_numpy()[ring]
                yield out
        return run

    schema = "query_id long, q array<long>, share long, ring int"
    search(blocks, queries.mapInPandas(ask(True), schema), k).write.parquet(f"{folder}/first")
    found = spark.read.parquet(f"{folder}/first")
    place = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = lambda rows: rows.withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= k)
    floor = ranked(found).where(F.col("rank") == k).select("query_id", F.col("score").alias("floor"))
    rest = queries.join(floor, "query_id", "left").withColumn("floor", F.coalesce(F.col("floor").cast("double"), F.lit(float("-inf"))))
    return ranked(found.unionByName(search(blocks, rest.mapInPandas(ask(False), schema), k))
                  ).select("query_id", "rank", "vec_id", "score")


def nearest_vectors_job(spark: SparkSession, root: str) -> DataFrame:
    """The ten best matches of every vector whose id is divisible by 100."""
    return top_k(spark.read.parquet(f"{root}/embeddings.parquet"), F.col("vec_id") % 100 == 0)
