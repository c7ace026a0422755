"""Surrogates for personal data.

Detected entities are replaced by made-up ones of the same type and format. A
surrogate follows from a secret key and the entity's own value, so an entity
reads the same wherever it occurs, also when it is written with other
separators. Names are found after a title, and then wherever else they stand in the
same text; their surrogates keep gender and script. Entities whose surrogates collide with
each other or with a real entity get new ones, so different entities stay different.
"""

from __future__ import annotations

import hashlib
import re
import unicodedata
from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField

from reelhouse.llm.batches import slices, texts, unused_names, with_columns
from reelhouse.session import new_run_dir

# Titles that precede a name, by the gender they tell.
TITLES = {"male": ["Mr", "Mister", "Herr", "Monsieur", "Señor", "Sr"],
          "female": ["Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Señora", "Sra"]}

# Given names for surrogates, by script and gender.
GIVEN = {("LATIN", "male"): ["Adam", "Bruno", "David", "Emil", "Felix", "Hugo", "Jonas", "Leo", "Martin", "Oscar", "Paul", "Victor"],
         ("LATIN", "female"): ["Alma", "Clara", "Elena", "Emma", "Helena", "Ida", "Julia", "Laura", "Maria", "Nora", "Sofia", "Vera"],
         ("CYRILLIC", "male"): ["Борис", "Виктор", "Иван", "Олег", "Павел", "Юрий"],
         ("CYRILLIC", "female"): ["Анна", "Вера", "Ирина", "Мария", "Ольга", "Юлия"]}
# Ends of further given names, after syllables, by script and gender.
GIVEN_ENDS = {("LATIN", "male"): ["bert", "fred", "hard", "mund", "rik", "win"],
              ("LATIN", "female"): ["berta", "ella", "lina", "linda", "rika", "trude"],
              ("CYRILLIC", "male"): ["бор", "дан", "мир", "слав"],
              ("CYRILLIC", "female"): ["дана", "лина", "мира", "слава"]}
# Syllables of names for surrogates, by script.
SYLLABLES = {"LATIN": ["ba", "del", "fer", "ko", "lan", "mar", "nel", "ro", "san", "tor", "va", "wen"],
             "CYRILLIC": ["ба", "вел", "дор", "ко", "лан", "мар", "не", "ро", "сан", "тор"]}

ENTITY = re.compile(r"""
      (?P<email>(?<![\w.+%-])[\w.+%-]+@[\w-]+(?:\.[\w-]+)+)
    | (?P<secret>(?:(?<=token)|(?<=key)|(?<=secret)|(?<=password)|(?<=passwd))["']?\s*[:=]\s*["']?[^\s"',;]{6,}
        | \b(?=[a-fA-F]*\d)[0-9a-fA-F]{32,}\b | \b(?:AKIA|ghp_|sk-)[0-9A-Za-z_-]{16,})
    | (?P<iban>\b[A-Z]{2}\d{2}(?:[ ]?[0-9A-Z]{4}){3,7}(?:[ ]?[0-9A-Z]{1,3})?\b)
    | (?P<ip>(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\w]|\.\d))
    | (?P<card>(?<![\w.+-])\d{4}[ -]?\d{4}[ -]?\d{4}[ -]?\d{1,7}(?![\w-]))
    | (?P<ssn>(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-]))
    | (?P<phone>(?<![\w.])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,5}\)|\d{2,5})(?:[ .-]?\d{2,4}){2,4}(?![\w]))
    """, re.VERBOSE)
NAME = re.compile(r"\b(?P<title>" + "|".join(t for ts in TITLES.values() for t in ts)
                  + r")\.?[ ](?P<first>[^\W\d_](?:[\w-]|'(?!s\b)(?=\w))+)(?:[ ](?P<last>[^\W\d_](?:[\w-]|'(?!s\b)(?=\w))+))?")
# With fewer letters and digits a secret is masked already, and an address is none.
LEAST_CHARACTERS = {"secret": 4, "email": 2}
# Every entity holds a digit, an @ or one of these words.
MARK = re.compile(r"[\d@]")
MARK_WORDS = ["token", "key", "secret", "password", "passwd", "AKIA", "ghp_", "sk-", *(t for ts in TITLES.values() for t in ts)]


def mentions(text: str, found: list[tuple[int, int, str, str]]) -> Iterator[tuple[int, int, str, str]]:
    """Places outside the entities ``found`` where their names stand again, also in capitals."""
    names = [(kind, value) for _, _, kind, value in found if kind in ("male", "female", "surname")]
    if not names:
        return
    spellings = {value.upper(): (kind, value) for kind, value in names} | {value: (kind, value) for kind, value in names}
    starts = [start for start, *_ in found]
    for m in re.finditer(rf"\b(?:{'|'.join(map(re.escape, sorted(spellings, key=len, reverse=True)))})\b", text):
        before = bisect_left(starts, m.end())
        if not before or found[before - 1][1] <= m.start():
            yield m.start(), m.end(), *spellings[m.group()]


def entities(text: str) -> Iterator[tuple[int, int, str, str]]:
    """Start, end, type and value of each entity, in order. Values leave out what only formats them."""
    if not MARK.search(text) and not any(word in text for word in MARK_WORDS):
        return
    found = []
    for m in ENTITY.finditer(text):
        kind, start, value = m.lastgroup, m.start(), m.group()
        if kind == "secret" and not value[0].isalnum():  # keep the sign and quote before it
            inner = re.search(r"[^\s\"':=].*", value, re.DOTALL)
            if not inner:
                continue
            start, value = start + inner.start(), inner.group()
        digits = re.sub(r"\D", "", value)
        if kind == "phone" and (len(digits) < 9 or len(digits) > 15 or value.isdigit() or re.match(r"(?:19|20)\d\d[-.]\d\d[-.]\d\d", value)):
            continue
        if sum(c.isalnum() for c in value[:value.rfind(".") if kind == "email" else None]) < LEAST_CHARACTERS.get(kind, 0):
            continue
        found.append((start, start + len(value), kind, {
            "email": value.lower(), "iban": value.replace(" ", ""), "card": digits, "phone": digits}.get(kind, value)))
    for m in NAME.finditer(text):
        gender = next(g for g, titles in TITLES.items() if m["title"] in titles)
        parts = [p for p in ("first", "last") if m[p] and m[p][0].isupper()]
        if parts[:1] == ["first"]:
            for p in parts:
                name = m[p].title() if len(m[p]) > 1 and m[p].isupper() else m[p]
                found.append((m.start(p), m.end(p), gender if p == "first" and len(parts) == 2 else "surname", name))
    kept, end = [], 0
    for entity in sorted(found):
        if entity[0] >= end:
            kept.append(entity)
            end = entity[1]
    yield from sorted([*kept, *mentions(text, kept)])


class Surrogates:
    """Surrogates under one key. ``attempt`` leads to another one for the same value."""

    def __init__(self, key: bytes):
        self.key = key

    def _numbers(self, kind: str, value: str, attempt: int) -> Iterator[int]:
        block = 0
        while True:
            seed = f"{kind}\0{value}\0{attempt}\0{block}".encode()
            yield from hashlib.blake2b(seed, key=self.key).digest()
            block += 1

    def value(self, kind: str, value: str, attempt: int = 0) -> str:
        """The surrogate of an entity's value, never the value itself."""
        draw = self._numbers(kind, value, attempt)
        pick = lambda choices: choices[(next(draw) << 8 | next(draw)) % len(choices)]
        if kind in ("male", "female", "surname"):
            script = unicodedata.name(value[0], "LATIN").split()[0]
            script = script if script in SYLLABLES else "LATIN"
            syllables = lambda n: "".join(pick(SYLLABLES[script]) for _ in range(n)).capitalize()
            if kind == "surname":
                made = syllables(4 + attempt)
            else:
                made = syllables(3 + attempt) + pick(GIVEN_ENDS[script, kind]) if attempt else pick(GIVEN[script, kind])
        elif kind == "ip":
            made = ".".join(str(1 + pick(range(254))) for _ in range(4))
        else:
            hexadecimal = kind == "secret" and re.fullmatch(r"[0-9a-f]+", value)
            keep = {"iban": 2, "phone": max(0, len(value) - 10)}.get(kind, 0)
            top_level = value.rfind(".") if kind == "email" else len(value)
            made = "".join(
                c if i < keep or i >= top_level or not c.isalnum()
                else pick("0123456789abcdef") if hexadecimal
                else pick("123456789" if i == keep else "0123456789") if c.isdigit()
                else pick("ABCDEFGHJKLMNPQRSTUVWXYZ") if c.isupper() else pick("abcdefghijkmnopqrstuvwxyz")
                for i, c in enumerate(value))
            if kind == "card" and luhn(value):
                made = next(made[:-1] + d for d in "0123456789" if luhn(made[:-1] + d))
        return made if made != value else self.value(kind, value, attempt + 1)

    def written(self, original: str, kind: str, value: str, attempt: int = 0) -> str:
        """The surrogate with the separators and case of the original."""
        made = self.value(kind, value, attempt)
        if kind in ("card", "phone", "iban"):
            rest = iter(made)
            return "".join(next(rest) if c.isalnum() else c for c in original)
        return made.upper() if len(original) > 1 and original.isupper() else made


def luhn(digits: str) -> bool:
    """Whether the last digit is the card number's check digit."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def entity_table(docs: DataFrame, key: bytes, folder: str, text: str = "text") -> DataFrame:
    """Every different entity of the corpus with a surrogate of its own (``kind``, ``value``, ``attempt``, ``made``)."""
    spark = docs.sparkSession
    schema = "kind string, value string, attempt int, made string"

    def find(batches):
        own = Surrogates(key)
        for part in slices(batches):
            seen = {(k, v) for t in texts(part, text) for _, _, k, v in entities(t)}
            yield pa.RecordBatch.from_pylist(
                [{"kind": k, "value": v, "attempt": 0, "made": own.value(k, v)} for k, v in seen],
                pa.schema([("kind", pa.string()), ("value", pa.string()), ("attempt", pa.int32()), ("made", pa.string())]))

    def again(batches):
        own = Surrogates(key)
        for part in batches:
            part["attempt"] += 1
            part["made"] = [own.value(k, v, a) for k, v, a in zip(part["kind"], part["value"], part["attempt"])]
            yield part

    docs.select(text).mapInArrow(find, schema).distinct().write.parquet(f"{folder}/round0")
    table, number = spark.read.parquet(f"{folder}/round0"), 0
    while True:
        # Of the entities that share a surrogate the first keeps it, unless it is a real value.
        claims = table.groupBy("kind", "made").agg(F.min("value").alias("owner"))
        real = table.select("kind", F.col("value").alias("made"), F.lit(True).alias("real"))
        judged = table.join(claims, ["kind", "made"]).join(real, ["kind", "made"], "left")
        clash = judged.where((F.col("value") != F.col("owner")) | F.col("real")).select(table.columns)
        number += 1
        clash.mapInPandas(again, schema).write.parquet(f"{folder}/clash{number}")
        changed = spark.read.parquet(f"{folder}/clash{number}")
        if changed.isEmpty():
            return table
        kept = table.join(changed.select("kind", "value"), ["kind", "value"], "left_anti")
        kept.unionByName(changed).write.parquet(f"{folder}/round{number}")
        table = spark.read.parquet(f"{folder}/round{number}")


def replace_entities(docs: DataFrame, key: bytes, text: str = "text") -> DataFrame:
    """``docs`` with surrogates in ``text`` and their number in ``n_replaced``.

    The same entity gets the same surrogate in every document; different
    entities of a type get different ones, none of which is a real entity of the
    corpus. Null texts stay null, texts without entities stay as they are, and
    all other columns are kept (``n_replaced`` is replaced if it exists).
    """
    spark, folder = docs.sparkSession, new_run_dir(docs.sparkSession, "surrogates")
    moved = entity_table(docs, key, folder, text).where("attempt > 0").select("kind", "value", "attempt")
    changed, = unused_names(docs, 1)
    if moved.isEmpty():
        docs = docs.withColumn(changed, F.lit(None).cast("map<string,int>"))
    else:
        docs = with_attempts(docs, moved, folder, text, changed)

    def make():
        own = Surrogates(key)

        def compute(part):
            out, counts = [], []
            for whole, attempts in zip(part.column(text).to_pylist(), part.column(changed).to_pylist()):
                attempts, pieces, at, n = dict(attempts or ()), [], 0, 0
                for start, end, kind, value in entities(whole or ""):
                    pieces += [whole[at:start], own.written(whole[start:end], kind, value, attempts.get(f"{kind} {value}", 0))]
                    at, n = end, n + 1
                out.append("".join(pieces) + whole[at:] if n else whole)
                counts.append(n)
            return [pa.array(out, pa.string()), pa.array(counts, pa.int64())]

        return compute

    order = [c for c in docs.columns if c not in (changed, "n_replaced")] + ["n_replaced"]
    return with_columns(docs, [StructField(text, StringType()), StructField("n_replaced", LongType())], make).select(order)


def with_attempts(docs: DataFrame, moved: DataFrame, folder: str, text: str, column: str) -> DataFrame:
    """``docs`` with a map of the entities in each text whose first surrogate was taken."""
    text_key = unused_names(docs, 2)[1]

    def find(batches):
        for part in slices(batches):
            yield pa.RecordBatch.from_pylist(
                [{text_key: t, "kind": k, "value": v} for t, whole in zip(part.column(text_key).to_pylist(), texts(part, text))
                 for k, v in {(k, v) for _, _, k, v in entities(whole)}],
                pa.schema([(text_key, pa.int64()), ("kind", pa.string()), ("value", pa.string())]))

    keyed = docs.withColumn(text_key, F.xxhash64(text))
    held = keyed.select(text_key, text).mapInArrow(find, f"{text_key} long, kind string, value string")
    (held.join(moved, ["kind", "value"]).distinct().groupBy(text_key).agg(F.map_from_entries(F.collect_list(F.struct(
        F.concat_ws(" ", "kind", "value"), "attempt"))).alias(column)).write.parquet(f"{folder}/attempts"))
    # The stored table's size is known, so Spark broadcasts it only while it is small.
    return keyed.join(docs.sparkSession.read.parquet(f"{folder}/attempts"), text_key, "left").drop(text_key)


def private_data_job(spark: SparkSession, root: str, key: bytes = b"documents") -> DataFrame:
    """Every document's text with surrogates for personal data."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return replace_entities(docs, key)
