"""Licence notices found through an index of the rarest words of their templates.

Counts over the whole corpus give each template word its inverse document
frequency. The index lists, for each rare word, the templates that hold it and its
place there. A text's rare words are looked up; each posting says where its template
would start, and starts on which enough postings agree are compared word by word.
The index holds so many words of a template that no match of the wanted score is missed.
A match counts only if the template's key phrase stands in the text.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.batches import unused_names
from reelhouse.llm.line_rules import let

# Phrases that name a licence, with its label.
BASE_PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

_FREE = "is free software you can redistribute it and or modify it under the terms of the gnu"
_LATER = "general public license as published by the free software foundation either version"

# Wording of short notices, of standard headers and of the licences' own texts: label, notice, key phrase.
TEMPLATES = [
    ("apache", "licensed under the apache license version 2 0", "apache license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted",
     "redistribution and use"),
    ("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    ("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
    ("gpl", "this work is licensed under the gnu general public license version 3", "general public license"),
    ("mit", "released under the mit license", "mit license"),
    ("mpl", "subject to the terms of the mozilla public license version 2 0", "mozilla public license"),
    ("reserved", "all rights reserved", "rights reserved"),
    ("agpl", f"this program {_FREE} affero {_LATER} 3 of the license", "affero general public license"),
    ("agpl", "the gnu affero general public license is a free copyleft license for software and other kinds of works",
     "affero general public license"),
    ("apache", "each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable "
     "copyright license to reproduce prepare derivative works of", "contributor hereby grants to you"),
    ("bsd", "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer",
     "redistributions of source code"),
    ("cc-by", "licensed under cc by 4 0", "cc by 4 0"),
    *((f"cc-{short}", f"creative commons {name} {version}", f"commons {name} {version[:3]}")
      for short, name in (("by", "attribution"), ("by-sa", "attribution sharealike"), ("by-nd", "attribution noderivatives"),
                          ("by-nc", "attribution noncommercial"), ("by-nc-sa", "attribution noncommercial sharealike"),
                          ("by-nc-nd", "attribution noncommercial noderivatives"))
      for version in ("4 0 international", "3 0 unported")),
    ("cc0", "has waived all copyright and related or neighboring rights to", "waived all copyright and related"),
    ("cc0", "affirmer hereby overtly fully permanently irrevocably and unconditionally waives abandons and surrenders all of "
     "affirmer s copyright and related rights", "affirmer hereby overtly"),
    ("epl", "this program and the accompanying materials are made available under the terms of the eclipse public license",
     "eclipse public license"),
    ("epl", "the accompanying program is provided under the terms of this eclipse public license agreement",
     "eclipse public license"),
    ("gpl", f"this program {_FREE} {_LATER} 3 of the license", "gnu general public license"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted "
     "provided that the above copyright notice and this permission notice appear in all copies", "permission notice appear in all copies"),
    ("lgpl", f"this library {_FREE} lesser {_LATER} 2 1 of the license", "lesser general public license"),
    ("lgpl", "this version of the gnu lesser general public license incorporates the terms and conditions of version 3 of the gnu "
     "general public license", "lesser general public license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation "
     "files the software to deal in the software without restriction including without limitation the rights to use copy modify "
     "merge publish distribute sublicense and or sell copies of the software", "to deal in the software without restriction"),
    ("mpl", "this source code form is subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
    ("mpl", "each contributor hereby grants you a world wide royalty free non exclusive license a under intellectual property rights "
     "other than patent or trademark licensable by such contributor", "contributor hereby grants you"),
    ("unlicense", "this is free and unencumbered software released into the public domain anyone is free to copy modify publish use "
     "compile sell or distribute this software", "free and unencumbered software"),
]


def word_line(text: Column) -> Column:
    """The words of a text in lower case, each between single spaces."""
    return F.concat(F.lit(" "), F.regexp_replace(
        F.lower(F.coalesce(text, F.lit(""))), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " "), F.lit(" "))


def has(line: Column, phrase: str) -> Column:
    """Whether the words of ``phrase`` stand consecutively in a word line."""
    return F.contains(line, F.lit(f" {phrase} "))


def phrase_starts(words: Column, phrase: str) -> Column:
    """Places, from 0, where the words of ``phrase`` stand consecutively."""
    parts = phrase.split()
    here = lambda i: reduce(lambda a, b: a & b, (F.coalesce(F.get(words, i + k) == p, F.lit(False))
                                                 for k, p in enumerate(parts)))
    return F.filter(F.transform(words, lambda w, i: F.when(w == parts[0], i)), lambda i: i.isNotNull() & here(i))


def word_weights(docs: DataFrame, text: str = "text") -> dict[str, float]:
    """Inverse document frequency of every template word over all documents.

    Only one count for each template word reaches the driver.
    """
    vocabulary = sorted({w for _, notice, _ in TEMPLATES for w in notice.split()})
    # A word line starts with a blank, so every document also has the empty word.
    held = F.array_intersect(F.split(word_line(F.col(text)), " "), F.lit(["", *vocabulary]))
    counts = {r["word"]: r["count"] for r in docs.select(F.explode(held).alias("word")).groupBy("word").count().collect()}
    return {w: math.log((counts.get("", 0) + 1) / (counts.get(w, 0) + 1)) + 0.01 for w in vocabulary}


def rare_postings(weights: dict[str, float], min_score: float) -> dict[str, list[tuple[int, int, int]]]:
    """For each indexed word its postings: template number, place in it, and how many postings must agree on a start.

    A match of ``min_score`` lacks at most the other share of a template's weight. The rarest words
    are indexed until, whatever a match lacks, two of them stand at their places (all words, if that takes all).
    """
    postings: dict[str, list[tuple[int, int, int]]] = {}
    for number, (_, notice, _) in enumerate(TEMPLATES):
        parts = notice.split()
        lacking = (1 - min_score) * sum(weights[p] for p in parts) + 1e-9
        places = sorted(range(len(parts)), key=lambda k: (-weights[parts[k]], k))
        taken, weight = 0, 0.0
        while taken < len(places) and weight - weights[parts[places[0]]] <= lacking:
            weight += weights[parts[places[taken]]]
            taken += 1
        agreeing = 2 if weight - weights[parts[places[0]]] > lacking else 1
        for k in places[:taken]:
            postings.setdefault(parts[k], []).append((number, k, agreeing))
    return postings


def possible_starts(words: Column, postings: dict[str, list[tuple[int, int, int]]]) -> Column:
    """Templates with the places in a list of words where enough of their rare words agree that they start."""
    entry = lambda t, k, n: F.struct(F.lit(t).alias("template"), F.lit(k).alias("place"), F.lit(n).alias("agreeing"))
    index = F.map_from_arrays(F.lit(list(postings)), F.array(*(F.array(*(entry(*e) for e in found)) for found in postings.values())))

    def places_of(rare: Column) -> Column:
        at = F.transform(words, lambda w, i: F.when(F.array_contains(rare, w), F.struct(w.alias("word"), i.alias("i"))))
        return F.when(F.size(rare) > 0, F.filter(at, lambda p: p.isNotNull()))

    def agreed(hits: Column) -> Column:
        same = lambda x, y: F.coalesce((x["template"] == y["template"]) & (x["start"] == y["start"]), F.lit(False))
        enough = F.filter(hits, lambda x, j: same(x, F.get(hits, j + x["agreeing"] - 1)))
        return F.array_distinct(F.transform(enough, lambda x: F.struct(x["template"].alias("template"), x["start"].alias("start"))))

    look_up = lambda p: F.transform(F.element_at(index, p["word"]), lambda e: F.struct(
        e["template"].alias("template"), (p["i"] - e["place"]).alias("start"), e["place"].alias("place"), e["agreeing"].alias("agreeing")))
    places = let(F.array_intersect(words, F.lit(list(postings))), places_of)
    return let(F.sort_array(F.flatten(F.transform(places, look_up))), agreed)


def match_score(words: Column, template: Column, start: Column, weights: dict[str, float]) -> Column:
    """Share, by weight, of a template's words that stand at their places if it begins at ``start``."""
    notices = [notice.split() for _, notice, _ in TEMPLATES]
    totals = [sum(weights[p] for p in parts) for parts in notices]
    expected = F.array(*(F.array(*(F.struct(F.lit(p).alias("word"), F.lit(weights[p] / total).alias("share")) for p in parts))
                         for parts, total in zip(notices, totals)))
    stands = F.transform(F.get(expected, template), lambda e, k: F.when(F.get(words, start + k) == e["word"], e["share"]).otherwise(0.0))
    return F.aggregate(stands, F.lit(0.0), lambda total, share: total + share)


def scan(docs: DataFrame, min_score: float = 0.6, text: str = "text") -> DataFrame:
    """``docs`` with the licences that each text names.

    Adds ``n_words``; ``n_base``, the places of ``BASE_PHRASES``, with the first and
    last of them (null if none) and their ``base_labels``; ``labels``, which also
    has the templates that match to ``min_score`` or more; and ``score``, that of
    the best such template, 0 without one. Labels are sorted and joined by commas, empty if there are
    none. A null text has no words. Existing columns of these names are replaced.
    """
    weights = word_weights(docs, text)
    line_name, words_name, starts_name, close_name = names = unused_names(docs, 4)
    line, words, starts, close = map(F.col, names)
    labels, keys = F.lit([t[0] for t in TEMPLATES]), F.lit([f" {t[2]} " for t in TEMPLATES])
    base_starts = F.flatten(F.array(*(F.when(has(line, p), let(words, lambda w: phrase_starts(w, p))).otherwise(
        F.array().cast("array<int>")) for p in BASE_PHRASES)))
    with_key = lambda found: F.filter(found, lambda m: F.contains(line, F.get(keys, m["template"])))
    matches = F.transform(with_key(possible_starts(words, rare_postings(weights, min_score))), lambda m: F.struct(
        F.get(labels, m["template"]).alias("label"), match_score(words, m["template"], m["start"], weights).alias("score")))
    base = F.array_compact(F.array(*(F.when(has(line, p), F.lit(label)) for p, label in BASE_PHRASES.items())))
    found = (docs.withColumn(line_name, word_line(F.col(text)))
             .withColumn(words_name, F.split(F.btrim(line), " "))
             .withColumns({starts_name: base_starts, close_name: F.coalesce(
                 F.filter(matches, lambda m: m["score"] >= min_score), F.array().cast("array<struct<label:string,score:double>>"))}))
    return found.withColumns({
        "n_words": F.when(F.btrim(line) == "", 0).otherwise(F.size(words)).cast("long"),
        "n_base": F.size(starts).cast("long"),
        "first_word": F.array_min(starts).cast("long"),
        "last_word": F.array_max(starts).cast("long"),
        "base_labels": F.array_join(F.sort_array(base), ","),
        "labels": F.array_join(F.sort_array(F.array_union(base, F.transform(close, lambda m: m["label"]))), ","),
        "score": F.least(F.lit(1.0), F.coalesce(F.array_max(F.transform(close, lambda m: m["score"])), F.lit(0.0))),
    }).drop(*names)


def document_licences_job(spark: SparkSession, root: str) -> DataFrame:
    """Licences that every document names."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return scan(docs).drop("text")
