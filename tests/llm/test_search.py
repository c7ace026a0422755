"""Searches and vector codes against brute force, on rows made up for these tests."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from reelhouse.llm import ranked_search, vector_codes, vector_tree

SCHEMA = "vec_id long, embedding array<float>, label int, leaf string, v int, score int"


@pytest.fixture(scope="module")
def vectors(spark):
    """Clustered vectors, many copies of one, odd rows, and columns whose names the operators use too."""
    r = np.random.default_rng(6)
    centres = r.normal(size=(12, 16))
    rows = (centres[r.integers(0, 12, 1500)] + r.normal(size=(1500, 16)) * 0.4).astype(np.float32)
    rows[100:400] = rows[100]
    rows = [x.tolist() for x in rows]
    rows[3:10] = [None, [None] * 16, [float("nan")] * 16, [float("inf")] * 16, [1.0], [], [0.0] * 16]
    labels = [None if i % 3 else i % 7 for i in range(len(rows))]
    return spark.createDataFrame([(i, x, y, "mine", 1, 2) for i, (x, y) in enumerate(zip(rows, labels))], SCHEMA).repartition(5)


def kept(df, zeros):
    rows = sorted((r.vec_id, np.array(r.embedding, float), r.label) for r in df.collect()
                  if r.embedding and len(r.embedding) == 16 and None not in r.embedding and np.isfinite(r.embedding).all())
    return [r for r in rows if zeros or r[1].any()]


def test_nearest_vectors_are_found_and_scored(spark, vectors):
    rows = kept(vectors, zeros=False)
    ids, v = np.array([r[0] for r in rows]), np.stack([r[1] for r in rows])
    found = {}
    for row in vector_tree.nearest(vectors, F.col("vec_id") % 20 == 0, leaf_rows=20).orderBy("query_id", "rank").collect():
        found.setdefault(row.query_id, []).append((row.rank, row.vec_id, row.score))
    assert set(found) == {i for i in ids.tolist() if i % 20 == 0}
    hits = 0
    for query, got in found.items():
        scores = (v * v[ids == query]).sum(1)
        assert [g[0] for g in got] == list(range(1, 21)) and query not in [g[1] for g in got]
        assert got == sorted(got, key=lambda g: (-g[2], g[1])) and len({g[1] for g in got}) == 20
        assert all(abs(g[2] - scores[ids == g[1]][0]) < 1e-12 for g in got)
        least = np.sort(scores[ids != query])[-20]
        hits += sum(g[2] >= least - 1e-12 for g in got)
    assert hits >= 0.9 * 20 * len(found)
    few = vectors.where("vec_id in (0, 1, 2, 3)")
    assert vector_tree.nearest(few.unionByName(few), F.col("vec_id") == 0).count() == 2
    assert vector_tree.nearest(few.where("false"), F.col("vec_id") == 0).count() == 0


def test_a_wider_search_visits_more_leaves():
    v = np.random.default_rng(1).normal(size=(600, 8))
    tree = vector_tree.fit_tree(v, 4, 10)
    sizes = dict(zip(*np.unique(tree.leaves_of(v), return_counts=True)))
    order = tree.best_leaves(v[0], sizes, len(sizes), 0)
    assert sorted(order) == sorted(sizes) and sum(sizes.values()) == 600
    assert tree.best_leaves(v[0], sizes, 5, 0) == order[:5]
    assert sum(sizes[leaf] for leaf in tree.best_leaves(v[0], sizes, 1, 200)) >= 200


def plain_codes(rows, parts=16, entries=64):
    """Codes, errors and codebooks by comparing every part with every entry."""
    v = np.floor(256 * np.stack([r[1] for r in rows])).astype(int).reshape(len(rows), parts, -1)
    books = v[:entries].transpose(1, 0, 2).copy()
    for final in (False, False, True):
        apart = ((v[:, :, None, :] - books[None]) ** 2).sum(3)
        codes = apart.argmin(2)
        if final:
            return codes, apart.min(2).sum(1), books
        for p in range(parts):
            for e in set(codes[:, p]):
                books[p, e] = v[codes[:, p] == e, p].sum(0) // (codes[:, p] == e).sum()


def test_codes_match_comparing_all_entries(spark, vectors):
    rows = kept(vectors, zeros=True)
    codes, error, books = plain_codes(rows)
    by_label = Counter()
    for row, e in zip(rows, error):
        by_label[row[2]] += int(e)
    expected = {(r[0], bytes(c.tolist()).hex(), int(e), by_label[r[2]]) for r, c, e in zip(rows, codes, error)}
    got, found = vector_codes.compress(vectors)
    assert {tuple(r) for r in got.collect()} == expected and (found == books).all()
    assert vector_codes.compress(vectors.where("false"))[0].count() == 0
    few = vectors.where("vec_id < 3")
    assert {r.error for r in vector_codes.compress(few.unionByName(few))[0].collect()} == {0}
    with pytest.raises(ValueError, match="equal parts"):
        vector_codes.compress(vectors, parts=5)


def test_remembered_cells_keep_the_nearest_entry():
    r = np.random.default_rng(2)
    entries, parts = r.integers(-90, 90, (64, 4)), r.integers(-140, 140, (5000, 4))
    entries[40:50] = entries[3]  # ties go to the lower number
    index = vector_codes.CellIndex(entries)
    apart = ((parts[:, None] - entries) ** 2).sum(2)
    for half in (slice(0, 2500), slice(2500, 5000)):
        number, distance = index.nearest(parts[half])
        own = apart[half]
        assert (number == own.argmin(1)).all() and (distance == own.min(1)).all()
    assert np.mean([len(x) for x in index.lists]) < 40


def plain_ranking(docs, items, k=10):
    """All documents scored for every item by the formula."""
    terms = lambda t: re.findall("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    bags = [(i, Counter(terms(t))) for i, t in docs if terms(t)]
    n, total = len(bags), sum(b.total() for _, b in bags)
    df = Counter(t for _, b in bags for t in b)
    wanted = {}
    for item, text in items:
        wanted.setdefault(item, set()).update(terms(text))
    out = set()
    for item, own in wanted.items():
        scores = []
        for i, bag in bags:
            m = 10 + 90 * bag.total() * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * bag[t] // (1000 * bag[t] + 8 * m)) for t in own if t in bag)
            scores += [(-score, i)] if score else []
        out |= {(item, rank + 1, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k])}
    return out


def test_ranking_matches_scoring_every_document(spark, monkeypatch):
    r = random.Random(9)
    words = ["".join(r.choice("abcdeé漢") for _ in range(r.randint(1, 3))) for _ in range(150)] + ["The"] * 40
    prose = lambda n: " ".join(r.choice(words) for _ in range(n))
    texts = [None, "", " ,. ", "x" * 5000, "THE the The", "Été été ÉTÉ"] + [prose(r.randint(1, 120)) for _ in range(300)]
    docs = list(enumerate(texts + texts[20:60]))
    items = [(i, prose(r.randint(1, 30))) for i in range(25)] + [(3, "more words été"), (None, "the"), (30, None), (31, ""), (32, "unseen")]
    df = spark.createDataFrame([(*d, "mine") for d in docs], "doc_id long, text string, terms string").repartition(3)
    asked = spark.createDataFrame(items, "item_id long, text string")
    found = lambda: {tuple(x) for x in ranked_search.rank_documents(df, asked).collect()}
    expected = plain_ranking(docs, items)
    assert found() == expected
    monkeypatch.setattr(ranked_search, "QUERIES_AT_ONCE", 7)
    assert found() == expected
    assert ranked_search.rank_documents(df.where("false"), asked).count() == 0
    assert ranked_search.rank_documents(df, asked.where("false")).count() == 0


def test_a_task_never_reads_many_blocks_at_once(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(ranked_search, "new_run_dir", lambda *_: str(tmp_path / "search"))
    docs = spark.range(40).selectExpr("id AS doc_id", "concat('word ', id) AS text").coalesce(1)
    blocks = docs.select(F.array("doc_id").alias("doc_ids"))
    ranked_search.write_blocks(blocks, str(tmp_path / "blocks"))
    ranked_search.rank_documents(docs, spark.createDataFrame([(1, "word 7")], "item_id long, text string")).collect()
    sizes = [pq.read_metadata(f).num_rows for f in tmp_path.rglob("*.parquet") if f.parent.name in ("blocks", "postings", "0")]
    assert sum(sizes) == 42 and max(sizes) == ranked_search.BLOCKS_PER_FILE


def test_bounds_rule_out_documents_but_never_a_best_one():
    r = np.random.default_rng(5)
    for _ in range(200):
        lists = {bytes([t]): (np.sort(r.choice(300, n, replace=False)).astype(np.int32), r.integers(1, 100, n))
                 for t, n in enumerate(r.integers(1, 200, 6))}
        scores = np.zeros(300, int)
        for at, x in lists.values():
            scores[at] += x
        units = []
        for a, b in ((0, 1), (2, 3), (4, 5)):
            both = np.zeros(300, int)
            for t in (a, b):
                both[lists[bytes([t])][0]] += lists[bytes([t])][1]
            units.append((int(both.max()), (bytes([a]), bytes([b]))))
        least = int(r.integers(1, 400))
        found, got = ranked_search.best_documents(lists, units, 300, 10, least)
        best = [i for i in np.lexsort((np.arange(300), -scores))[:10] if scores[i] >= least]
        assert set(best) <= set(found.tolist()) and (got == scores[found]).all()
