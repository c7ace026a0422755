"""Collaboration graph of people linked by shared titles (lenient cast and crew)."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from reelhouse.operators.graph import connected_components, hops_from
from reelhouse.plans.lenient import LenientFrames
from reelhouse.schemas import DEFAULT_RUN_DATE

DEFAULT_SOURCE_PERSON = "nm0000100"


def credits_graph(cast_crew: DataFrame) -> DataFrame:
    """One row per (movie_id, person_id): the person-title membership graph."""
    return cast_crew.select("movie_id", "person_id")


def collaboration_components_job(spark: SparkSession, root: str,
                                 run_date: _dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Connected groups of people linked by shared titles."""
    cc = LenientFrames(spark, root, run_date).cast_crew
    return connected_components(credits_graph(cc), "movie_id", "person_id")


def degrees_from_person_job(spark: SparkSession, root: str, run_date: _dt.date = DEFAULT_RUN_DATE,
                            source: str = DEFAULT_SOURCE_PERSON) -> DataFrame:
    """Fewest shared-title steps from ``source`` to every reachable person."""
    cc = LenientFrames(spark, root, run_date).cast_crew
    return hops_from(credits_graph(cc), "movie_id", "person_id", source)
