"""Approximate nearest vectors by inner product with a hierarchical k-means tree.

Vectors are split into clusters, and each cluster again, until leaves are small. A query
keeps a priority queue of nodes, ordered by its inner product with their centres: the best
node is taken out and replaced by its children, or visited if it is a leaf. How many leaves
a query visits is calibrated: exact neighbours of some queries show how far the visits must
widen to find the wanted share of them.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.session import new_run_dir

BLOCK_ROWS = 32_768
SHARE_ROWS = 8_192
ROUTE_ROWS = 500
QUERIES_AT_ONCE = 128


@dataclass
class Tree:
    """Centres of all nodes and the children of each; node 0 is the root, a leaf has no children."""

    centres: np.ndarray
    children: list[list[int]] = field(default_factory=list)

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector: the nearest centre at every level."""
        leaf, open_nodes = np.zeros(len(vectors), np.int64), [(0, np.arange(len(vectors)))]
        while open_nodes:
            node, rows = open_nodes.pop()
            if not len(rows) or not self.children[node]:
                leaf[rows] = node
                continue
            kids = np.array(self.children[node])
            nearest = nearest_centres(vectors[rows], self.centres[kids])
            open_nodes += [(int(kid), rows[nearest == i]) for i, kid in enumerate(kids)]
        return leaf

    def best_leaves(self, query: np.ndarray, sizes: dict[int, int], leaves: int, rows: int) -> list[int]:
        """Leaves in the order of their visits: at least ``leaves`` of them, and until they hold ``rows`` vectors."""
        closeness = (self.centres @ query).tolist()
        queue, visited, seen = [(-closeness[0], 0)], [], 0
        while queue and (len(visited) < leaves or seen < rows):
            node = heapq.heappop(queue)[1]
            for kid in self.children[node]:
                heapq.heappush(queue, (-closeness[kid], kid))
            if node in sizes:
                visited.append(node)
                seen += sizes[node]
        return visited


def nearest_centres(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres ** 2).sum(1) - 2 * vectors @ centres.T).argmin(1)


def fit_tree(vectors: np.ndarray, branches: int, leaf_rows: int, rounds: int = 10, seed: int = 0) -> Tree:
    """A tree whose leaves hold at most ``leaf_rows`` of ``vectors``, more only if they are equal."""
    rng, centres, children = np.random.default_rng(seed), [], []

    def grow(rows: np.ndarray, centre: np.ndarray) -> int:
        node = len(centres)
        centres.append(centre)
        children.append([])
        if len(rows) > leaf_rows:
            distinct = np.unique(rows, axis=0)
            means = distinct[rng.choice(len(distinct), min(branches, len(distinct)), replace=False)]
            for _ in range(rounds if len(means) > 1 else 0):
                own = nearest_centres(rows, means)
                means = np.array([rows[own == i].mean(0) if (own == i).any() else m for i, m in enumerate(means)])
            own = nearest_centres(rows, means)
            if len(np.unique(own)) > 1:
                children[node] = [grow(rows[own == i], means[i]) for i in np.unique(own)]
        return node

    if len(vectors):
        grow(vectors, vectors.mean(0))
    return Tree(np.array(centres), children)


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Lists of equal length as rows."""
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    values = flat.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(flat), len(values) // max(1, len(flat)))


def usable_vectors(vectors: DataFrame, vec_id: str, vector: str) -> DataFrame:
    """``id`` and ``v``, one row for each id: vectors of the most common length with finite
    components that are not all zero; of several with one id the smallest."""
    v = F.col(vector).cast("array<double>")
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("v", lambda x: x != 0)
    rows = vectors.select(F.col(vec_id).cast("long").alias("id"), v.alias("v")).where(F.col("id").isNotNull() & finite)
    length = rows.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("v") == (length["n"] if length else 0)).groupBy("id").agg(F.min("v").alias("v"))


def exact_neighbours(index: DataFrame, probes: pd.DataFrame, k: int) -> pd.DataFrame:
    """Leaves of the ``k`` best vectors for each of a few probes (``id``, ``v``), over the whole index."""
    ids, asked = probes["id"].to_numpy(), np.array(probes["v"].tolist(), float)

    def best(batches):
        found = pd.DataFrame({"probe": [], "leaf": [], "score": []})
        for part in batches:
            scores = asked @ matrix(part["v"]).T
            scores[ids[:, None] == part["id"].to_numpy()] = -np.inf
            top = np.argsort(-scores, axis=1)[:, :k]
            new = pd.DataFrame({"probe": np.repeat(np.arange(len(ids)), top.shape[1]), "leaf": part["leaf"].to_numpy()[top].ravel(),
                                "score": np.take_along_axis(scores, top, 1).ravel()})
            found = pd.concat([found, new[new["score"] > -np.inf]]).sort_values("score", ascending=False).groupby("probe").head(k)
        yield pa.RecordBatch.from_pandas(found.astype({"probe": "int32", "leaf": "int64", "score": float}), preserve_index=False)

    rank = F.row_number().over(Window.partitionBy("probe").orderBy(F.desc("score"), "leaf"))
    return index.mapInArrow(best, "probe int, leaf long, score double").where("score is not null").select(
        "probe", "leaf", rank.alias("rank")).where(F.col("rank") <= k).toPandas()


def visits_needed(tree: Tree, sizes: dict[int, int], probes: pd.DataFrame, truth: pd.DataFrame, recall: float) -> int:
    """Smallest number of visited leaves that finds the share ``recall`` of the probes' exact neighbours."""
    at = []
    for probe, rows in truth.groupby("probe"):
        order = tree.best_leaves(np.array(probes["v"].iloc[probe], float), sizes, len(sizes), 0)
        place = {leaf: i + 1 for i, leaf in enumerate(order)}
        at += [place[leaf] for leaf in rows["leaf"]]
    return sorted(at)[max(0, int(np.ceil(recall * len(at))) - 1)] if at else 1


def search_block(k: int):
    """The best ``k`` vectors of a block for each query, among the leaves that the query visits."""
    def run(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        out = {"query_id": [], "vec_id": [], "score": []}
        if vectors.num_rows and queries.num_rows:
            vectors = vectors.sort_by([("leaf", "ascending"), ("id", "ascending")])
            ids, leaf, v = vectors["id"].to_numpy(), vectors["leaf"].to_numpy(), matrix(vectors["v"])
            leaves, starts = np.unique(leaf, return_index=True)
            ends = [*starts[1:], len(leaf)]
            for first in range(0, queries.num_rows, QUERIES_AT_ONCE):
                part = queries.slice(first, QUERIES_AT_ONCE)
                asks, q = part["query_id"].to_numpy(), matrix(part["q"])
                wanted = np.array([np.isin(leaves, w) for w in part["leaves"].to_pylist()])
                scores = np.full((len(q), len(v)), -np.inf)
                for i, (a, b) in enumerate(zip(starts, ends)):
                    who = np.flatnonzero(wanted[:, i])
                    scores[who, a:b] = q[who] @ v[a:b].T
                scores[asks[:, None] == ids] = -np.inf
                last = np.partition(scores, max(0, len(v) - k), axis=1)[:, max(0, len(v) - k)]
                for query, vector, row, least in zip(asks, q, scores, last):
                    # Products of whole matrices can differ in the last digits between equal vectors.
                    near = np.flatnonzero((row > -np.inf) & (row >= least - 1e-9 * abs(least)))
                    exact = (v[near] * vector).sum(1)
                    top = np.lexsort((ids[near], -exact))[:k]
                    out["query_id"] += [int(query)] * len(top)
                    out["vec_id"] += ids[near[top]].tolist()
                    out["score"] += exact[top].tolist()
        return pa.table(out, schema=pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())]))
    return run


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, recall: float = 0.95, branches: int = 16, leaf_rows: int = 64,
            sample: int = 20_000, probes: int = 200, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` nearest vectors found for every row that ``is_query`` marks, by inner product.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, exact for the rows found and with ties to the
    smaller id; fewer than ``k`` only if there are fewer other vectors. The tree is fitted to the ``sample`` vectors whose
    ids hash lowest, with at most ``leaf_rows`` of them in a leaf, and holds every vector. Leaf visits are calibrated to
    ``recall`` on ``probes`` queries. Rows without an id, and vectors that are null, zero, of another length than most or
    hold null or non-finite components take no part. Of rows that share an id one counts. Other columns are ignored.
    """
    spark, folder = vectors.sparkSession, new_run_dir(vectors.sparkSession, "vector-tree")
    usable_vectors(vectors, vec_id, vector).write.parquet(f"{folder}/vectors")
    rows = spark.read.parquet(f"{folder}/vectors")
    by_hash = lambda df, n: df.orderBy(F.xxhash64("id"), "id").limit(n).toPandas()
    tree = fit_tree(np.array(by_hash(rows, sample)["v"].tolist(), float), branches, leaf_rows)

    def place(batches):
        for part in batches:
            yield part.append_column("leaf", pa.array(tree.leaves_of(matrix(part["v"]))))

    rows.mapInArrow(place, "id long, v array<double>, leaf long").write.parquet(f"{folder}/index")
    index = spark.read.parquet(f"{folder}/index")
    # One row for each leaf, fewer than the vectors of the sample.
    sizes = {r["leaf"]: r["count"] for r in index.groupBy("leaf").count().orderBy("leaf").collect()}
    asks = vectors.where(is_query).select(F.col(vec_id).cast("long").alias("id")).distinct()
    queries = index.join(asks, "id", "left_semi")
    some = by_hash(queries.select("id", "v"), probes)
    visits = visits_needed(tree, sizes, some, exact_neighbours(index, some, k), recall) if len(some) else 1

    # Leaves lie one after another in blocks of equal size, so that a large leaf is spread over several.
    ends = np.cumsum(list(sizes.values()), dtype=np.int64)
    spans = {leaf: (int(end - n), int(end)) for (leaf, n), end in zip(sizes.items(), ends)}
    starts = spark.createDataFrame([(leaf, a, b - a) for leaf, (a, b) in spans.items()], "leaf long, start long, n long")
    spot = F.pmod(F.xxhash64("id"), F.col("n"))
    asking = queries.count()
    shares = asking // SHARE_ROWS + 1
    blocks = index.join(F.broadcast(starts), "leaf").select(
        "id", "v", "leaf", F.floor((F.col("start") + spot) / BLOCK_ROWS).alias("block"),
        F.explode(F.sequence(F.lit(0), F.lit(shares - 1))).alias("share"))

    def route(batches):
        for part in batches:
            out = {"query_id": [], "q": [], "block": [], "leaves": []}
            for query, v in zip(part["id"].to_pylist(), matrix(part["v"])):
                asked: dict[int, list[int]] = {}
                for leaf in tree.best_leaves(v, sizes, visits, k + 1):
                    a, b = spans[leaf]
                    for block in range(a // BLOCK_ROWS, (b - 1) // BLOCK_ROWS + 1):
                        asked.setdefault(block, []).append(leaf)
                for block, leaves in asked.items():
                    for name, value in zip(out, (query, v, block, leaves)):
                        out[name].append(value)
            yield pa.RecordBatch.from_pydict(out, schema=pa.schema([
                ("query_id", pa.int64()), ("q", pa.list_(pa.float64())), ("block", pa.int64()), ("leaves", pa.list_(pa.int64()))]))

    # Queries are few bytes but take long to route, so their number decides how many tasks share them.
    asked = queries.select("id", "v").repartition(asking // ROUTE_ROWS + 1, "id").mapInArrow(route, "query_id long, q array<double>, block long, leaves array<long>").withColumn(
        "share", F.pmod(F.xxhash64("query_id"), F.lit(shares)).cast("int"))
    found = blocks.groupBy("block", "share").cogroup(asked.groupBy("block", "share")).applyInArrow(
        search_block(k), "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_found_job(spark: SparkSession, root: str) -> DataFrame:
    """The twenty nearest vectors found for every vector whose id is divisible by 20."""
    return nearest(spark.read.parquet(f"{root}/embeddings.parquet"), F.col("vec_id") % 20 == 0)
