"""Operators on texts against plain versions, over odd rows made up for these tests."""

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reelhouse.llm import bpe, licences, line_rules, packing, repeated_passages, token_store, tokens, url_rules

random.seed(7)
PIECES = ["the ", "license ", "it's", "  ", "\n", "\t", "\r\n", "é", "漢字", "🙂", "\u3000", "123", "...", "MIT License", "a" * 50, " |", "\x1c"]
TEXTS = [None, "", " ", "\n\n", "word", "one two three four five " * 30, "x" * 3000, "<|endoftext|>",
         "Released under the MIT license.", "the GNU General  Public-License, and MIT license", *(
             "".join(random.choice(PIECES) for _ in range(random.randint(1, 60))) for _ in range(120))]
JSON, RANKS = (os.path.join(os.environ["TOKENIZER_DIR"], n) for n in (tokens.LIBRARY_FILE, tokens.RANKS_FILE))


@pytest.fixture(scope="module")
def docs(spark):
    """Every text, the first ones twice, with columns whose names the operators also add."""
    rows = [(i, t, "host" if i % 3 else None, 1, "mine") for i, t in enumerate(TEXTS + TEXTS[:12])]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, n_words int, ids string").repartition(3)


@pytest.fixture(scope="module")
def library_ids():
    tokenizer = Tokenizer.from_file(JSON)
    tokenizer.encode_special_tokens = True
    return [np.array(e.ids, "<u4") for e in tokenizer.encode_batch([t or "" for t in TEXTS + TEXTS[:12]], add_special_tokens=False)]


def test_ids_are_those_of_the_reference_encoder_and_decode_to_the_text(docs):
    ranks = {t: i for i, t in enumerate(bpe.MatrixBpe.from_file(RANKS).bytes_of) if t}
    plain = tiktoken.Encoding("plain", pat_str=tokens.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    for row in bpe.decode(bpe.encode(docs, RANKS), RANKS).collect():
        assert np.frombuffer(row.ids, "<u4").tolist() == plain.encode_ordinary(row.text or "")
        assert bytes(row.decoded) == (row.text or "").encode()


def test_every_id_lies_in_one_piece_and_sequences_have_no_gaps(docs, library_ids):
    rows = packing.piece_digest(packing.pack(docs, JSON, capacity=64)).collect()
    for doc, ids in enumerate(library_ids):
        ids, at = np.append(ids, 0).astype("<u4"), 0
        for r in sorted((r for r in rows if r.doc_id == doc), key=lambda r: r.start):
            assert (r.start, r.ids_crc32, r.doc_tokens) == (at, zlib.crc32(ids[at:at + r.length].tobytes()), len(ids))
            at += r.length
        assert at == len(ids)
    padding = total = 0
    for sequence in {r.sequence_id for r in rows}:
        at = 0
        for r in sorted((r for r in rows if r.sequence_id == sequence), key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 64
        total, padding = total + at, padding + (64 - at if at & (at - 1) else 0)
    assert padding < 0.03 * total


def test_token_files_give_back_all_ids_in_order(docs, library_ids, tmp_path):
    files = token_store.write_tokens(docs, str(tmp_path / "ids"), JSON, file_tokens=500)
    assert files.count() > 3
    start, found = 0, {r.doc_id: r for r in token_store.read_digest(files).collect()}
    for doc, ids in enumerate(library_ids):
        ids = np.append(ids, 0).astype("<u4")
        assert tuple(found[doc])[1:] == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_any_token_of_a_file_is_found_directly():
    ids = np.array([random.choice([3, 255, 256, 70_000, 2**24 + 5, 2**32 - 1]) for _ in range(3000)], np.uint32)
    stored = token_store.TokenFile(token_store.file_bytes(["a", None], np.array([1000, 3000]), ids))
    assert [stored.token(i) for i in range(3000)] == ids.tolist()
    assert stored.document(1)[0] == 1000 and (stored.document(1)[1] == ids[1000:]).all()


def plain_measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    counts = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(5)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated),
            len(words) < 10 or 100 * len(repeated) > 20 * len(words))


def test_measures_match_a_plain_count(docs):
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    for row in line_rules.judge(docs).collect():
        assert tuple(row[n] for n in names) == plain_measures(row.text or ""), row.text


def test_columns_of_any_name_stay(docs):
    named = docs.withColumns({n: F.lit("mine") for n in ("_id", "_removed", "_spans", "_row", "passing0", "passing3")})
    for operator in (line_rules.judge, licences.scan, repeated_passages.without_repeats):
        rows = operator(named).collect()
        assert len(rows) == len(TEXTS) + 12
        assert {(r["_id"], r["_removed"], r["_spans"], r["_row"], r.passing0, r.passing3) for r in rows} == {("mine",) * 6}


def test_shared_lines_go_but_copies_of_a_document_stay(spark):
    # Made-up prose: one footer under many texts, some texts of little else, and one text copied often.
    words = lambda seed, n: " ".join("".join(random.Random(seed * 999 + i).choices("abcdefgh", k=6)) for i in range(n))
    footer = "all that this page says may change without any notice at all"
    rows = [(i, f"{words(i, 40)}\n{words(-i - 1, 40)}\n{footer}", "a") for i in range(30)]
    rows += [(100 + i, f"{footer}\n{words(500 + i, 2)}", "a") for i in range(5)]
    rows += [(200 + i, f"{words(900, 30)}\n{words(901, 30)}\n{words(902, 30)}", "a") for i in range(30)]
    judged = {r.doc_id: r for r in line_rules.judge(spark.createDataFrame(rows, "doc_id long, text string, source string"),
                                                    max_documents=20).collect()}
    assert {d for d, r in judged.items() if not r.kept} == set(range(100, 105))
    assert footer not in judged[3].clean_text and judged[3].words_left == 80
    assert judged[200].clean_text == judged[200].text


def test_several_shared_lines_go_whatever_else_is_copied(spark):
    # Made-up prose: three lines on every page of a host, and one of these pages copied often.
    words = lambda seed: " ".join("".join(random.Random(seed * 999 + i).choices("abcdefgh", k=6)) for i in range(12))
    shared = [words(-k) for k in (1, 2, 3)]
    own = [[words(10 * i + k) for k in range(3)] for i in range(60)]
    rows = [(i, "\n".join(shared + own[i]), "a") for i in range(60)] + [(100 + i, "\n".join(shared + own[0]), "a") for i in range(60)]
    judged = line_rules.judge(spark.createDataFrame(rows, "doc_id long, text string, source string"), max_documents=20)
    assert {r.doc_id: r.clean_text for r in judged.collect()} == {i: "\n".join(own[i if i < 60 else 0]) for i, *_ in rows}


def test_licence_phrases_match_a_plain_search(docs):
    phrases = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    for row in licences.scan(docs).collect():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (row.text or "").translate(lower))
        starts = [(i, label) for phrase, label in phrases.items() for i in range(len(words))
                  if words[i:i + len(phrase.split())] == phrase.split()]
        places = [i for i, _ in starts]
        assert (row.n_words, row.n_base, row.first_word, row.last_word, row.base_labels) == (
            len(words), len(places), min(places, default=None), max(places, default=None), ",".join(sorted({l for _, l in starts})))
        assert 0 <= row.score <= 1 and set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}


def test_licences_are_known_by_their_own_texts(spark):
    texts = {
        "mit": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
            documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights
            to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons""",
        "isc": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
            granted, provided that the above copyright notice and this permission notice appear in all copies.""",
        "gpl,lgpl": """This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General
            Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option)""",
        "agpl,gpl": """This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General
            Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option)""",
        "epl": """This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0
            which is available at""",
        "cc0": "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
        "cc-by": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "cc-by-sa": "This work is licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License.",
        "unlicense": """This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish,
            use, compile, sell, or distribute this software, either in source code form or as a compiled binary""",
        "": "You may deal with this software as with any other, and distribute copies free of charge.",
    }
    docs = spark.createDataFrame([(t, n) for n, t in texts.items()], "text string, expected string")
    assert {r.expected: r.labels for r in licences.scan(docs).collect()} == {n: n for n in texts}


def test_index_finds_every_template_that_a_full_comparison_finds(spark):
    # Made-up texts: notices with words changed, cut off or put between others.
    rng = random.Random(3)
    texts = []
    for _, notice, key in licences.TEMPLATES * 4:
        words = [rng.choice(["other", "license", "the", "software"]) if rng.random() < rng.choice([0, 0.1, 0.4]) else w for w in notice.split()]
        words = words[rng.choice([0, 0, 1, 3]):len(words) - rng.choice([0, 0, 2])]
        texts.append(" ".join(rng.choices(["a", "gnu", "work", "of"], k=rng.randint(0, 9)) + words + [rng.choice(["", key])]))
    docs = spark.createDataFrame([(t, "mine") for t in texts], "text string, passing0 string")
    weights = licences.word_weights(docs)
    unsure = 0
    for row in licences.scan(docs).collect():
        words, close = row.text.split(), {}
        for label, notice, key in licences.TEMPLATES:
            parts = notice.split()
            shares = [sum(weights[p] for k, p in enumerate(parts) if 0 <= at + k < len(words) and words[at + k] == p)
                      / sum(weights[p] for p in parts) for at in range(-len(parts), len(words))]
            if f" {key} " in f" {' '.join(words)} ":
                close[label] = max(close.get(label, 0), *shares)
        if any(abs(s - 0.6) < 1e-6 for s in close.values()):
            unsure += 1
            continue
        assert set(row.labels.split(",")) - {""} == {n for n, s in close.items() if s > 0.6} | set(row.base_labels.split(",")) - {""}
        assert row.score == pytest.approx(max((s for s in close.values() if s > 0.6), default=0)) and row.passing0 == "mine"
    assert unsure < 5


def test_longest_url_rule_wins(spark):
    rules = [("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block")]
    cases = {"http://a.EXAMPLE.org/es/x?q": "example.org/es/", "http://example.org/en/12/3": "example.org/en/1",
             "http://example.org/en/2": "org/", "http://org?x": None, "http://notexample.org/es/": "org/", "example.org/es/": None,
             None: None, "http://example.com/es/": None}
    df = spark.createDataFrame([(u, "taken") for u in cases], "url string, rule string")
    for row in url_rules.judge(df, rules).collect():
        assert (row.rule, row.verdict) == (cases[row.url], dict(rules).get(cases[row.url], "allow"))


def test_empty_tables_give_empty_results(spark, docs, tmp_path):
    none = docs.where("false")
    for result in (bpe.encode(none, RANKS), packing.pack(none, JSON), line_rules.judge(none), licences.scan(none),
                   token_store.read_digest(token_store.write_tokens(none, str(tmp_path / "none"), JSON))):
        assert result.count() == 0
