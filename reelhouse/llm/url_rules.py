"""Allow and block rules for URLs in a trie over reversed host labels and path segments.

A rule such as ``example.org/en/1`` fits its host and all subdomains if the
URL's path starts with the rule's path. Of all rules that fit, the longest wins.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from reelhouse.llm.batches import with_columns

PAGE_RULES = [("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"),
              ("com/fr/", "allow"), ("com/de/", "block")]
MAX_RULE_CHARACTERS = 50_000_000


def _segments(path: str) -> list[str]:
    """Path segments with their closing slash; the last may have none."""
    return path.replace("/", "/\n").rstrip("\n").split("\n") if path else []


class RuleTrie:
    """Nodes are dictionaries: a label or segment leads to the next node.

    ``""`` leads from a host's node to its paths, and ``None`` to the starts of
    a last segment, with the rule that each of them ends.
    """

    def __init__(self, rules: list[tuple[str, str]]):
        self.root: dict = {}
        for rule, verdict in rules:
            host, slash, path = rule.partition("/")
            node = self.root
            for label in reversed(host.lower().split(".")):
                node = node.setdefault(label, {})
            node = node.setdefault("", {})
            *whole, last = _segments(slash + path) or [""]
            for segment in whole:
                node = node.setdefault(segment, {})
            node.setdefault(None, {})[last] = (rule, verdict)

    def find(self, host: str, path: str) -> tuple[str, str] | None:
        """The longest rule that fits, with its verdict; of equally long ones that of the longer host."""
        best, node = None, self.root
        segments = _segments(path)
        for label in reversed(host.split(".")):
            node = node.get(label)
            if node is None:
                break
            at = node.get("")
            for segment in [*segments, ""]:
                if at is None:
                    break
                for start, found in at.get(None, {}).items():
                    if segment.startswith(start) and (best is None or len(found[0]) >= len(best[0])):
                        best = found
                at = at.get(segment)
        return best


def with_host_and_path(df: DataFrame, url: str = "url") -> DataFrame:
    """``df`` with host (A-Z in lower case) and path of each URL; both empty without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    part = lambda i: F.coalesce(F.regexp_extract(url, pattern, i), F.lit(""))
    return df.withColumn("host", F.translate(part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
                         ).withColumn("path", part(2))


def judge(df: DataFrame, rules: list[tuple[str, str]], default: str = "allow", url: str = "url") -> DataFrame:
    """``df`` with host, path, the rule that decides (null if none fits) and the verdict.

    ``rules`` are pairs of a rule and ``allow`` or ``block``; they are sent to every
    executor, so together they may hold at most ``MAX_RULE_CHARACTERS``. Longer
    lists are judged in parts, and the longest rule found wins. URLs that no rule
    fits, null and malformed ones included, get ``default``. Existing columns of
    the added names are replaced; rows and their order of columns stay.
    """
    parts, size = [[]], 0
    for rule in rules:
        if size + len(rule[0]) > MAX_RULE_CHARACTERS:
            parts, size = [*parts, []], 0
        parts[-1].append(rule)
        size += len(rule[0])
    df = with_host_and_path(df, url).withColumn("rule", F.lit(None).cast("string")).withColumn("verdict", F.lit(default))
    for part in parts:
        shared = df.sparkSession.sparkContext.broadcast(part)

        def make(shared=shared):
            trie = RuleTrie(shared.value)

            def compute(rows):
                columns = [rows.column(c).to_pylist() for c in ("host", "path", "rule", "verdict")]
                out = []
                for host, path, rule, verdict in zip(*columns):
                    found = trie.find(host, path)
                    out.append(found if found and len(found[0]) > len(rule or "") else (rule, verdict))
                return [pa.array([r for r, _ in out], pa.string()), pa.array([v for _, v in out], pa.string())]

            return compute

        df = with_columns(df, [StructField("rule", StringType()), StructField("verdict", StringType())], make)
    return df


def page_verdicts_job(spark: SparkSession, root: str) -> DataFrame:
    """Every page's URL judged by ``PAGE_RULES``."""
    pages = spark.read.parquet(f"{root}/pages.parquet").select("page_id", "url")
    return judge(pages, PAGE_RULES).select("page_id", "host", "path", "rule", "verdict")
