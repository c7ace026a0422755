"""Operators over whole corpora and vectors against brute force, on rows made up for these tests."""

import random
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelhouse.llm import near_copies, repeated_passages, suffix_array, surrogates, top_k


@pytest.fixture(scope="module")
def rows():
    """Texts with copies, near copies, shared passages, repeats within a text, and odd rows."""
    r = random.Random(5)
    prose = lambda n: " ".join("".join(r.choice("abcdé") for _ in range(r.randint(2, 7))) for _ in range(n))
    passage, base = prose(60), prose(300).split()
    texts = [None, "", "  ", "short", "short", "a" * 500, "ab" * 150]
    texts += [prose(r.randint(5, 80)) for _ in range(30)] + [f"{prose(20)} {passage} {prose(20)}" for _ in range(6)]
    texts += [" ".join(w if r.random() > 0.01 else "changed" for w in base) for _ in range(25)] + [prose(50) + "\n" + passage[:120]] * 4
    return list(enumerate(texts))


def test_bytes_of_repeated_strings_go(spark, rows):
    docs = spark.createDataFrame([(*row, [1]) for row in rows], "doc_id long, text string, rest array<int>").repartition(5)
    data = {i: (t or "").encode() for i, t in rows}
    seen = Counter(d[i:i + 200] for d in data.values() for i in range(len(d) - 199))
    for row in repeated_passages.without_repeats(docs).collect():
        d = data[row.doc_id]
        gone = np.zeros(len(d) + 1, int)
        for i in range(len(d) - 199):
            if seen[d[i:i + 200]] > 1:
                gone[i:i + 200] = 1
        assert bytes(row.rest) == bytes(b for b, g in zip(d, gone) if not g)
        assert (row.n_bytes, row.n_removed, row.n_spans) == (len(d), gone.sum(), (np.diff(gone, prepend=0) == 1).sum())
    assert repeated_passages.without_repeats(docs.where("false")).count() == 0


def test_a_short_text_is_no_repeat_of_itself(spark):
    # Made-up texts of 220 bytes, each with a long divider of its own character.
    r = random.Random(8)
    side = lambda: "".join(r.choices("abcdefgh ", k=20))
    texts = [side() + chr(c) * 180 + side() for c in range(33, 97)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: bytes(r.rest).decode() for r in repeated_passages.without_repeats(docs).collect()} == dict(enumerate(texts))


def test_very_frequent_anchors_are_split(spark, rows, monkeypatch):
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    digest = lambda: {(r.doc_id, bytes(r.rest)) for r in repeated_passages.without_repeats(docs).collect()}
    expected = digest()
    monkeypatch.setattr(repeated_passages, "HOT_ANCHOR", 1)
    assert digest() == expected


def test_no_task_sorts_a_passage_of_very_many_texts(spark, monkeypatch):
    # Made-up texts around one passage.
    r = random.Random(9)
    prose = lambda n: "".join(r.choices("abcdefgh ", k=n))
    passage = prose(600)
    docs = spark.createDataFrame([(i, f"{prose(300)}<{passage}>{prose(300)}") for i in range(60)], "doc_id long, text string")
    digest = lambda: {(row.doc_id, bytes(row.rest)) for row in repeated_passages.without_repeats(docs).collect()}
    expected, sizes, sort = digest(), [], repeated_passages.repeated_spans

    def watched(context, *args):
        sizes.extend(row["count"] for row in context.groupBy("key").count().collect())
        return sort(context, *args)

    monkeypatch.setattr(repeated_passages, "HOT_ANCHOR", 20)
    monkeypatch.setattr(repeated_passages, "repeated_spans", watched)
    assert digest() == expected and all(len(rest) < 600 for _, rest in expected)
    assert max(sizes, default=0) <= 20


def test_suffix_array_is_the_sorted_order():
    r = random.Random(2)
    for _ in range(60):
        text = [r.choice([1, 2, 3, 4]) for _ in range(r.randint(0, 80))] + [2] * r.randint(0, 30) + [0]
        assert suffix_array.suffix_array(np.array(text, np.uint16), 10**6).tolist() == sorted(range(len(text)), key=lambda i: text[i:])


def bag(text):
    words = (text or "").split()
    return Counter(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else Counter()


def test_classes_are_what_similar_texts_connect(spark, rows, monkeypatch):
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    bags, first = {i: bag(t) for i, t in rows}, {i: i for i, _ in rows}
    for _ in rows:
        for i, a in bags.items():
            for j, b in bags.items():
                if a and j < i and (a & b).total() >= 0.8 * (a | b).total():
                    first[i] = first[j] = min(first[i], first[j])
    found = lambda: {r.doc_id: r.class_id for r in near_copies.near_copy_classes(docs).collect()}
    assert found() == first
    assert len(set(first.values())) < len(rows) - 20
    monkeypatch.setattr(near_copies, "BLOCK_TEXTS", 4)  # pairs of blocks find the same links
    assert found() == first
    assert near_copies.near_copy_classes(docs.where("false")).count() == 0


def test_rows_without_an_id_are_classes_of_their_own(spark):
    same = " ".join(f"word{i}" for i in range(30))
    docs = spark.createDataFrame([(1, same), (2, same), (None, same), (None, None)], "doc_id long, text string")
    found = near_copies.near_copy_classes(docs).collect()
    assert sorted(map(tuple, found), key=str) == [(1, 1, 2), (2, 1, 2), (None, None, 1), (None, None, 1)]


def test_registers_agree_as_often_as_bags_overlap():
    r = np.random.default_rng(3)
    elements, a = near_copies.mix(np.arange(80, dtype=np.uint64)), r.integers(1, 9, 80)
    b = np.where(r.random(80) < 0.6, a, r.integers(1, 9, 80))
    found = near_copies.signatures(np.repeat([0, 1], 80), np.tile(elements, 2), np.concatenate([a, b]).astype(float), 2, 20_000)
    assert abs((found[0] == found[1]).mean() - np.minimum(a, b).sum() / np.maximum(a, b).sum()) < 0.02


def test_best_vectors_match_all_products(spark):
    r = random.Random(4)
    vectors = [[r.choice([-0.5, 0.0, 0.25, 0.7]) for _ in range(6)] for _ in range(400)]
    vectors[3:8] = [None, [None] * 6, [float("nan")] * 6, [float("inf")] * 6, [1.0]]
    df = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<float>")
    usable = {i: np.floor(1024 * np.array(v, np.float32).astype(float)).astype(int)
              for i, v in enumerate(vectors) if not 3 <= i < 8}
    expected = set()
    for q in (i for i in usable if i % 50 == 0):
        best = sorted((-int(usable[q] @ v), i) for i, v in usable.items() if i != q)[:10]
        expected |= {(q, n + 1, i, -s) for n, (s, i) in enumerate(best)}
    assert {tuple(x) for x in top_k.top_k(df, F.col("vec_id") % 50 == 0).collect()} == expected
    few = df.where("vec_id < 3")
    assert top_k.top_k(few, F.col("vec_id") == 0).count() == 2
    assert top_k.top_k(df.where("false"), F.col("vec_id") == 0).count() == 0


def test_surrogates_keep_type_format_and_identity(spark):
    # Made-up personal data.
    texts = ["Call +1 (974) 555-3436 or +1 974 555 3436.", "Write to ann.b@mail.example.com", "Card 4111 1111 1111 1111, host 10.2.3.4",
             'token = "9b0b3c6a43eb78aa99cbd7049c572391524f37a8"', "Mrs. Anna Berg met Mr. Berg.", "Plain words from 2024-05-06, page 12.", None, ""]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in surrogates.replace_entities(df, b"key").collect()}
    first, second = [s[:-1] if s[-1] == "." else s for s in found[0].text[5:].split(" or ")]
    assert [c for c in first if c.isdigit()] == [c for c in second if c.isdigit()] and first != "+1 (974) 555-3436"
    for i in (1, 2, 3, 4):
        kinds = lambda t: [k for *_, k, _ in surrogates.entities(t)]
        assert found[i].n_replaced > 0 and kinds(found[i].text) == kinds(texts[i])
        assert not any(texts[i][a:b] in found[i].text for a, b, *_ in surrogates.entities(texts[i]))
    assert surrogates.luhn("".join(c for c in found[2].text.split(",")[0] if c.isdigit()))
    surname = found[4].text.split(" met ")[0].split()[-1]
    assert found[4].text.endswith(f"Mr. {surname}.") and found[4].text.split()[1] in surrogates.GIVEN["LATIN", "female"]
    assert [found[i].text for i in (5, 6, 7)] == texts[5:]


def test_entities_are_found_whatever_else_the_text_holds():
    # Made-up secrets and names without a digit.
    texts = [f"my {word}: swordfish" for word in ("token", "key", "secret", "password", "passwd")]
    texts += [start + "abcdefghijklmnopqrst" for start in ("AKIA", "ghp_", "sk-")]
    texts += [f"{title} Berg" for titles in surrogates.TITLES.values() for title in titles]
    for text in texts:
        assert list(surrogates.entities(text)) == list(surrogates.entities(text + " 1")) != [], text


def test_colliding_surrogates_are_told_apart(spark, monkeypatch):
    # Made-up names: more given names than surrogates for them.
    names = ["Mr. " + a + b + "o Smith" for a in "BCDFGHKLMN" for b in "aeiou"]
    df = spark.createDataFrame(list(enumerate(names)), "doc_id long, text string")
    given = [r.text.split()[1] for r in surrogates.replace_entities(df, b"key").collect()]
    assert len(set(given)) == len(names)


def test_further_given_names_tell_the_gender():
    own = surrogates.Surrogates(b"key")
    for (script, gender), ends in surrogates.GIVEN_ENDS.items():
        value = "Ann" if script == "LATIN" else "Анна"
        made = {own.value(gender, value, attempt) for attempt in range(1, 30)}
        assert len(made) == 29 and all(name.endswith(tuple(ends)) for name in made)


def test_names_are_replaced_wherever_the_text_repeats_them(spark):
    # Made-up names.
    text = "Smith came. Mr. John Smith's dog left. Smith said, and JOHN too: Smithson, Smith@mail.example.com"
    row = surrogates.replace_entities(spark.createDataFrame([(1, text)], "doc_id long, text string"), b"key").first()
    surname, given = row.text.split()[0], row.text.split()[3]
    assert row.text.startswith(f"{surname} came. Mr. {given} {surname}'s dog left. {surname} said, and {given.upper()} too: Smithson, ")
    assert row.n_replaced == 6 and "Smith@" not in row.text and surname != "Smith"


def test_masked_secrets_and_signs_stay(spark):
    # Made-up texts whose secrets are masked, or that only look like an address.
    texts = ["password: ******", 'key = "--------"', "token: ****a1", "see _@_.com or -@-.org"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r.text for r in surrogates.replace_entities(df, b"key").orderBy("doc_id").collect()] == texts


def test_long_unbroken_texts_take_time_in_proportion():
    start = time.perf_counter()
    assert list(surrogates.entities("1 " + "a" * 1_000_000)) == []
    assert [e[2] for e in surrogates.entities("1 " + "a" * 200_000 + "@mail.example.com")] == ["email"]
    assert time.perf_counter() - start < 20


def test_a_name_in_capitals_is_the_same_name(spark):
    # Made-up names.
    df = spark.createDataFrame([(1, "Mr. Smith left."), (2, "MR SMITH and Mr. SMITH left.")], "doc_id long, text string")
    first, second = (r.text for r in surrogates.replace_entities(df, b"key").orderBy("doc_id").collect())
    assert first.split()[1].upper() == second.split()[-2] != "SMITH"


def test_the_filter_loses_no_wanted_row(spark):
    rows = spark.range(20_000).selectExpr("id", "id * 7 as key")
    wanted = rows.where("id % 50 = 0")
    kept = {r.id for r in near_copies.probably_in(rows, wanted, ["id", "key"]).collect()}
    assert {r.id for r in wanted.collect()} <= kept and len(kept) < 450
    assert near_copies.probably_in(rows, wanted.where("false"), ["id", "key"]).count() == 0
