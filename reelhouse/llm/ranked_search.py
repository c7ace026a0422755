"""Ranked lexical search: the best documents for many queries, by MaxScore with pair bounds.

Documents are cut into blocks, and each block is an inverted index of its own: for every
term the documents that hold it and how often. Term weights and lengths count over the whole
corpus. For the terms of the queries, a block then stores the score that each term adds to
each document, and for pairs of terms that queries use together the highest score that both
add to one document. Terms of a pair seldom reach their maxima in the same document, so a
pair's bound is below the sum of two single ones, and more documents are ruled out unseen.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.session import new_run_dir

# Runs of ASCII letters and digits and of all characters beyond ASCII, in UTF-8.
TERM = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
BLOCK_BYTES = 8_000_000
# A block is one row of megabytes, and Spark reads the rows of a Parquet file by the thousand: a task holds a whole file of them.
BLOCKS_PER_FILE = 4
QUERIES_AT_ONCE = 1_000
LISTS = pa.list_(pa.int64())
POSTINGS = pa.schema([("doc_ids", LISTS), ("lengths", LISTS), ("terms", pa.list_(pa.binary())), ("counts", LISTS),
                      ("docs", pa.list_(pa.int32())), ("times", pa.list_(pa.int32()))])
IMPACTS = pa.schema([("doc_ids", LISTS), ("terms", pa.list_(pa.binary())), ("counts", LISTS), ("docs", pa.list_(pa.int32())),
                     ("impacts", LISTS), ("firsts", pa.list_(pa.int32())), ("seconds", pa.list_(pa.int32())), ("bounds", LISTS)])
SPARK_POSTINGS = ("doc_ids array<long>, lengths array<long>, terms array<binary>, counts array<long>, docs array<int>, times array<int>")
SPARK_IMPACTS = ("doc_ids array<long>, terms array<binary>, counts array<long>, docs array<int>, impacts array<long>, "
                 "firsts array<int>, seconds array<int>, bounds array<long>")


def terms_of(text: str | None) -> list[bytes]:
    """Terms of a text with A-Z in lower case, repeats included; none for null."""
    return TERM.findall((text or "").encode("utf-8", "replace").lower())


def row_of(schema: pa.Schema, *values) -> pa.RecordBatch:
    """One row of list columns."""
    arrays = [pa.array([v if isinstance(v, list) else np.asarray(v)], f.type) for v, f in zip(values, schema)]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def field(batch: pa.RecordBatch, name: str, row: int) -> np.ndarray:
    return batch.column(name)[row].values.to_numpy(zero_copy_only=False)


def postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Inverted indexes of blocks of documents (``id``, ``text``); those without a term are left out."""
    numbers: dict[bytes, int] = defaultdict()
    numbers.default_factory = numbers.__len__
    ids, found, size = [], [], 0

    def block() -> pa.RecordBatch:
        lengths = np.array([len(f) for f in found], np.int64)
        # Sorted by term, then document; equal ones are the occurrences of a term in a document.
        keys, times = np.unique(np.concatenate(found) * len(found) + np.repeat(np.arange(len(found)), lengths), return_counts=True)
        counts = np.bincount(keys // len(found), minlength=len(numbers))
        return row_of(POSTINGS, ids, lengths, list(numbers), counts, (keys % len(found)).astype(np.int32), times.astype(np.int32))

    for batch in batches:
        for doc_id, text in zip(batch.column("id"), batch.column("text")):
            terms = terms_of(text.as_py())
            if terms:
                ids.append(doc_id.as_py())
                found.append(np.fromiter(map(numbers.__getitem__, terms), np.int64, len(terms)))
                size += sum(map(len, terms)) + 100
            if size > BLOCK_BYTES:
                yield block()
                numbers.clear()
                ids, found, size = [], [], 0
    if ids:
        yield block()


def write_blocks(blocks: DataFrame, path: str) -> None:
    """Store blocks, a few in each file, so that a task's memory does not grow with the number of its blocks."""
    blocks.write.option("maxRecordsPerFile", BLOCKS_PER_FILE).parquet(path)


def document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Terms and the number of a block's documents that hold each."""
    for batch in batches:
        for row in range(batch.num_rows):
            yield pa.RecordBatch.from_arrays([batch.column("terms")[row].values, batch.column("counts")[row].values], names=["term", "n"])


def term_pairs(terms: set[bytes], weights: dict[bytes, int]) -> list[tuple[bytes, ...]]:
    """A query's terms in pairs of similar weight, heaviest first; an odd last one alone."""
    order = sorted(terms, key=lambda t: (-weights[t], t))
    return [tuple(order[i:i + 2]) for i in range(0, len(order), 2)]


def impact_lists(weights: dict[bytes, int], pairs: list[tuple[bytes, bytes]], total_docs: int, total_terms: int):
    """Turns blocks of postings into scores of the weighted terms, with the joint maximum of each pair."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                terms, docs, times = batch.column("terms")[row].as_py(), field(batch, "docs", row), field(batch, "times", row).astype(np.int64)
                ends = np.cumsum(field(batch, "counts", row))
                m = 10 + 90 * field(batch, "lengths", row) * total_docs // total_terms
                lists = {}
                for i, term in enumerate(terms):
                    if term in weights:
                        part = slice(ends[i - 1] if i else 0, ends[i])
                        n = times[part]
                        lists[term] = docs[part], weights[term] * (1_000_000_000 * n // (1000 * n + 8 * m[docs[part]]))
                place = {term: i for i, term in enumerate(lists)}
                known = [(a, b) for a, b in pairs if a in place and b in place]
                bounds = []
                for a, b in known:
                    (docs_a, x), (docs_b, y) = lists[a], lists[b]
                    _, i, j = np.intersect1d(docs_a, docs_b, assume_unique=True, return_indices=True)
                    joint = (x[i] + y[j]).max(initial=0)
                    bounds.append(max(joint, np.delete(x, i).max(initial=0), np.delete(y, j).max(initial=0)))
                if lists:
                    yield row_of(IMPACTS, field(batch, "doc_ids", row), list(lists), [len(d) for d, _ in lists.values()],
                                 np.concatenate([d for d, _ in lists.values()]), np.concatenate([x for _, x in lists.values()]),
                                 [place[a] for a, _ in known], [place[b] for _, b in known], bounds)
    return run


def best_documents(lists: dict[bytes, tuple[np.ndarray, np.ndarray]], units: list[tuple[int, tuple[bytes, ...]]],
                   docs: int, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Documents of a block that may be among the best ``k`` with a score of ``least`` or more, and their scores.

    ``units`` are terms and pairs with their bounds. Units are added from the highest bound on. Once the rest cannot lift
    a new document to ``least``, only documents found so far go on, as long as their score and the rest reach it.
    """
    scores, rest, alive = np.zeros(docs, np.int64), sum(bound for bound, _ in units), None
    for bound, terms in sorted(units, reverse=True):
        if alive is None and rest < least:
            alive = scores > 0
        if alive is not None:
            alive &= scores + rest >= least
            if not alive.any():
                break
        for term in terms:
            at, impacts = lists[term]
            if alive is not None:
                some = alive[at]
                at, impacts = at[some], impacts[some]
            scores[at] += impacts
        rest -= bound
        if docs > k:  # scores only grow, so the k-th so far is a limit for the k-th in the end
            least = max(least, int(np.partition(scores, docs - k)[docs - k]))
    found = np.flatnonzero((scores >= max(1, least)) & (True if alive is None else alive))
    return found, scores[found]


def search(queries: dict[int, list[tuple[bytes, ...]]], k: int):
    """Best ``k`` documents of the task's blocks for each query, given as its terms in pairs."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = {query: (np.zeros(0, np.int64), np.zeros(0, np.int64)) for query in queries}
        for batch in batches:
            for row in range(batch.num_rows):
                doc_ids, terms = field(batch, "doc_ids", row), batch.column("terms")[row].as_py()
                cuts = np.cumsum(field(batch, "counts", row))[:-1]
                lists = dict(zip(terms, zip(np.split(field(batch, "docs", row), cuts), np.split(field(batch, "impacts", row), cuts))))
                highest = {term: int(impacts.max()) for term, (_, impacts) in lists.items()}
                joint = {(terms[a], terms[b]): int(x) for a, b, x in zip(*(field(batch, c, row) for c in ("firsts", "seconds", "bounds")))}
                for query, pairs in queries.items():
                    here = [tuple(t for t in pair if t in lists) for pair in pairs]
                    units = [(joint[p] if len(p) == 2 else highest[p[0]], p) for p in here if p]
                    ids, scores = best[query]
                    found, new = best_documents(lists, units, len(doc_ids), k, int(scores[-1]) if len(scores) == k else 1)
                    ids, scores = np.concatenate([ids, doc_ids[found]]), np.concatenate([scores, new])
                    top = np.lexsort((ids, -scores))[:k]
                    best[query] = ids[top], scores[top]
        for query, (ids, scores) in best.items():
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(ids), query)), pa.array(ids), pa.array(scores)], names=["query", "doc_id", "score"])
    return run


def rank_documents(docs: DataFrame, queries: DataFrame, k: int = 10, doc_id: str = "doc_id", text: str = "text",
                   item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for each item of ``queries``.

    Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``, ties to the smaller id. A term's weight is
    floor(1000 ln((2N + 2) / (2 df + 1))) for N documents with a term, df of which hold it; in a document with n terms, tf
    times this one, it adds weight * (10**9 tf div (1000 tf + 8 (10 + 90 n N div L))), where L counts all terms of the corpus.
    Items that share an id are one with the terms of all, and null is an id like any other; documents that share an id are
    ranked each on its own, those without an id not at all. Null and empty texts have no terms. Other columns are ignored.
    """
    spark, folder = docs.sparkSession, new_run_dir(docs.sparkSession, "ranked-search")
    write_blocks(docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text")).where("id is not null").mapInArrow(
        postings, SPARK_POSTINGS), f"{folder}/postings")
    index = spark.read.parquet(f"{folder}/postings")
    total = index.agg(F.sum(F.size("doc_ids")).alias("docs"), F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, n: a + n)).alias("terms")).first()

    as_terms = lambda batches: (pa.RecordBatch.from_arrays([b.column("query"), pa.array([sorted(set(terms_of(t))) for t in b.column(
        "text").to_pylist()], pa.list_(pa.binary()))], names=["query", "terms"]) for b in batches)
    items = queries.select(F.col(item_id).alias("item"), F.col(item_text).alias("text"))
    numbered = items.select("item").distinct().withColumn("query", F.monotonically_increasing_id())
    numbered.write.parquet(f"{folder}/items")
    numbered = spark.read.parquet(f"{folder}/items")
    parts = numbered.count() // QUERIES_AT_ONCE + 1
    items.join(numbered, items["item"].eqNullSafe(numbered["item"])).select("query", "text").mapInArrow(
        as_terms, "query long, terms array<binary>").select("query", F.explode("terms").alias("term")).distinct().withColumn(
        "part", F.pmod(F.xxhash64("query"), F.lit(parts))).write.partitionBy("part").parquet(f"{folder}/terms")
    asked = spark.read.schema("query long, term binary, part long").parquet(f"{folder}/terms")
    counts = index.select("terms", "counts").mapInArrow(document_counts, "term binary, n long").groupBy("term").agg(F.sum("n").alias("df"))
    asked.join(counts, "term").write.partitionBy("part").parquet(f"{folder}/weights")
    weighted = spark.read.schema("query long, term binary, df long, part long").parquet(f"{folder}/weights")

    for part in range(parts):
        # About QUERIES_AT_ONCE queries at a time, whatever their number.
        terms, weights = defaultdict(set), {}
        for row in weighted.where(F.col("part") == part).toLocalIterator():
            terms[row["query"]].add(bytes(row["term"]))
            weights[bytes(row["term"])] = math.floor(1000 * math.log((2 * total["docs"] + 2) / (2 * row["df"] + 1)))
        paired = {query: term_pairs(own, weights) for query, own in sorted(terms.items())}
        pairs = sorted({p for own in paired.values() for p in own if len(p) == 2})
        write_blocks(index.mapInArrow(impact_lists(weights, pairs, total["docs"] or 0, total["terms"] or 1), SPARK_IMPACTS), f"{folder}/impacts/{part}")
        spark.read.parquet(f"{folder}/impacts/{part}").mapInArrow(search(paired, k), "query long, doc_id long, score long").write.parquet(f"{folder}/found/part={part}")
    found = spark.read.schema("query long, doc_id long, score long").parquet(f"{folder}/found")
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).join(numbered, "query").select(
        F.col("item").alias("item_id"), "rank", "doc_id", "score")


def benchmark_matches_job(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return rank_documents(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
