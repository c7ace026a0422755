"""Quality rules on words and on lines that many documents of a host share.

Lines are normalised (case, outer blanks, digits) and hashed. A line that more
than a set number of different documents of one host hold, and more than a set share
of them, is boilerplate: it is removed, and documents with too little left are
rejected. Exact copies of a document count as one: each document is known by the hash
of its whole text. A document that would be rejected keeps the lines that it is the first
to hold, so that of many near copies one remains. Short lines are left alone, as ordinary
text shares them too.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.batches import unused_names

BLANKS = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 5
SHORTEST_LINE = 10


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once for the row."""
    return F.element_at(F.transform(F.array(value), body), 1)


def words_of(text: Column) -> Column:
    """Runs of characters other than blanks; none for null."""
    inner = F.btrim(text, F.lit(BLANKS))
    return F.when(F.coalesce(inner, F.lit("")) == "", F.array().cast("array<string>")).otherwise(
        F.split(inner, r"[\x20\x09-\x0D]+"))


def _covered(starts: Column) -> Column:
    """Number of words in windows that start at the given ascending places."""
    steps = F.transform(starts, lambda p, i: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, i + 1) - p, F.lit(WINDOW))))
    return F.aggregate(steps, F.lit(0), lambda total, step: total + step)


def repeated_words(words: Column) -> Column:
    """Number of words in windows of five words that occur twice or more in the list."""
    def in_windows(w: Column) -> Column:
        window = lambda i: F.xxhash64(*(F.get(w, i + k) for k in range(WINDOW)))
        return let(F.transform(F.sequence(F.lit(0), F.size(w) - WINDOW), window), of_hashes)

    def of_hashes(h: Column) -> Column:
        ranked = F.array_sort(F.transform(h, lambda x, i: F.struct(x.alias("x"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(let(ranked, of_ranked))

    def of_ranked(s: Column) -> Column:
        near = lambda x, k: F.coalesce(F.get(s, k)["x"] == x["x"], F.lit(False))
        twice = F.filter(s, lambda x, k: near(x, k + 1) | near(x, k - 1))
        return let(F.sort_array(F.transform(twice, lambda x: x["i"])), _covered)

    return F.when(F.size(words) < WINDOW, 0).otherwise(let(words, in_windows))


def base_measures(text: Column) -> dict[str, Column]:
    """Counts of a text's characters in words, symbols and repeated lines."""
    whole = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda l: F.btrim(l, F.lit(BLANKS)) != "")
    return {
        "word_chars": F.length(F.regexp_replace(whole, r"[\x20\x09-\x0D]+", "")).cast("long"),
        "n_symbols": F.regexp_count(whole, F.lit(r"[#*$%&|<>]")).cast("long"),
        "n_dup_lines": let(lines, lambda l: F.size(l) - F.size(F.array_distinct(l))).cast("long"),
    }


def line_key(line: Column) -> Column:
    """Hash of a normalised line; null for one of fewer than ten characters."""
    plain = F.regexp_replace(F.lower(F.btrim(line, F.lit(BLANKS))), "[0-9]+", "0")
    return F.when(F.length(plain) >= SHORTEST_LINE, F.xxhash64(plain))


def shared_lines(docs: DataFrame, max_documents: int, max_share: float, doc_id: str = "doc_id", text: str = "text",
                 host: str = "source") -> DataFrame:
    """Lines (``host``, ``line``) that over ``max_documents`` documents of a host with different texts hold, and over
    ``max_share`` of all its rows, with the smallest id among them as ``first``."""
    owner = F.coalesce(host, F.lit(""))
    keys = F.array_distinct(F.filter(F.transform(F.split(text, "\n"), line_key), lambda k: k.isNotNull()))
    rows = docs.select(owner.alias("host"), F.xxhash64(text).alias("document"), F.col(doc_id).alias("id"), F.explode(keys).alias("line"))
    # Copies are merged first, so that one frequent line is spread over many tasks.
    lines = (rows.groupBy("host", "document", "line").agg(F.min("id").alias("id")).groupBy("host", "line")
             .agg(F.count("*").alias("different"), F.min("id").alias("first")).where(F.col("different") > max_documents))
    sizes = docs.groupBy(owner.alias("host")).agg(F.count("*").alias("rows"))
    return lines.join(sizes, "host").where(F.col("different") > max_share * F.col("rows")).select("host", "line", "first")


def judge(docs: DataFrame, max_documents: int = 100, max_share: float = 0.001, min_words: int = 10, min_share: float = 0.2,
          doc_id: str = "doc_id", text: str = "text", host: str = "source") -> DataFrame:
    """``docs`` with its measures, the verdict and the text without boilerplate lines.

    Adds ``n_words``; ``n_repeat_words``, those in windows of five words that occur twice or
    more; the columns of ``base_measures``; ``base_failed`` (under ten words, or
    over a fifth of them in repeated windows); ``words_left`` after removal of
    boilerplate lines; ``kept``, false if ``base_failed`` or if fewer than
    ``min_words`` or ``min_share`` of the words are left; and ``clean_text``.
    Existing columns of these names are replaced. A null text has no words and is
    rejected; its ``clean_text`` is null. A null host is a host of its own. Rows
    that share an id also share the lines removed from them.
    """
    counted_name, own_id, removed_name, first_name, lines_name = names = unused_names(docs, 5)
    counted = let(words_of(F.col(text)), lambda w: F.struct(F.size(w).alias("n"), repeated_words(w).alias("repeated")))
    measured = docs.withColumns({**base_measures(F.col(text)), counted_name: counted}).withColumns({
        "n_words": F.col(f"{counted_name}.n").cast("long"), "n_repeat_words": F.col(f"{counted_name}.repeated").cast("long")}).drop(counted_name)
    line_words = F.transform(F.split(text, "\n"), lambda l: F.struct(line_key(l).alias("line"), F.size(words_of(l)).alias("n")))
    rows = docs.select(F.col(doc_id).alias(own_id), F.coalesce(host, F.lit("")).alias("host"), F.explode(F.array_distinct(
        F.transform(F.split(text, "\n"), line_key))).alias("line"))
    removed = (rows.join(shared_lines(docs, max_documents, max_share, doc_id, text, host), ["host", "line"]).groupBy(own_id).agg(
        F.collect_set("line").alias(removed_name), F.collect_set(F.when(F.col(own_id) == F.col("first"), F.col("line"))).alias(first_name)))
    joined = measured.withColumn(lines_name, line_words).join(
        removed, F.col(doc_id).eqNullSafe(F.col(own_id)), "left")
    n = F.col("n_words")

    def words_without(gone: Column) -> Column:
        left = F.filter(lines_name, lambda l: ~F.coalesce(F.array_contains(gone, l["line"]), F.lit(False)))
        return F.coalesce(F.aggregate(left, F.lit(0), lambda total, l: total + l["n"]), F.lit(0)).cast("long")

    enough = lambda left: (left >= min_words) & (left >= min_share * n)
    joined = joined.withColumn(removed_name, F.when((F.size(first_name) > 0) & ~enough(words_without(F.col(removed_name))),
                                                  F.array_except(removed_name, first_name)).otherwise(F.col(removed_name)))
    gone = F.coalesce(removed_name, F.array().cast("array<bigint>"))
    clean = F.array_join(F.filter(F.split(text, "\n"), lambda l: ~F.coalesce(
        F.array_contains(gone, line_key(l)), F.lit(False))), "\n")
    return (joined.withColumn("base_failed", (n < 10) | (100 * F.col("n_repeat_words") > 20 * n))
            .withColumn("words_left", words_without(gone))
            .withColumn("kept", ~F.col("base_failed") & enough(F.col("words_left")))
            .withColumn("clean_text", F.when(F.col(removed_name).isNull(), F.col(text)).otherwise(clean))
            .drop(*names))


def document_quality_job(spark: SparkSession, root: str) -> DataFrame:
    """Measures and verdict of every document."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text", "source")
    return judge(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                              "base_failed", "kept", "words_left")
