"""The strict warehouse from dump files of many days: loading day after day, and undoing a day.

Each dump day is one strict run, stamped with the midnight after it. The warehouse's commit
records are the ledger: they name the days that are done, so that a stopped backfill goes on
at the first day without a run. They also keep the tables as they were before each run. So a
bad day is undone by showing those of the run before it again; of later days only the upserts
are repeated, since their bronze and silver tables hold nothing of other days.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.plans import dumps, pipelines
from reelhouse.schemas import DATASET_TABLES, RAW_COLUMNS, raw_schema
from reelhouse.sources.warehouse import Warehouse

LOGS = ("bronze/rejects", "silver/error_log")


def stamp_of(day: str) -> _dt.datetime:
    """Run timestamp of a dump day: the midnight that ends it."""
    return _dt.datetime.fromisoformat(day) + _dt.timedelta(days=1)


def tables_of_day(spark: SparkSession, files: dict[str, str]) -> dict[str, DataFrame]:
    """Raw tables from the text files of one dump day.

    ``files`` maps dataset names to files or folders. Lines with the wrong number of fields, empty lines and headers
    are left out, empty values become the marker, and a dataset without files is an empty table.
    """
    tables = {}
    for dataset, table in DATASET_TABLES.items():
        if dataset not in files:
            tables[table] = spark.createDataFrame([], raw_schema(table))
            continue
        lines = spark.read.option("lineSep", "\n").text(files[dataset]).select(
            F.lit(dataset).alias("dataset"), F.col("value").alias("line"))
        tables[table] = dumps.classify(lines).where("kind = 'ok'").select(
            *[F.get("fields", F.lit(i)).alias(c) for i, c in enumerate(RAW_COLUMNS[table])])
    return tables


def load_days(spark: SparkSession, days: dict[_dt.date, dict[str, str]], warehouse: str, root: str) -> Warehouse:
    """One strict run for each dump day that has none yet, in the order of the days.

    ``days`` maps each dump day to its files (see ``tables_of_day``); the first run takes its gold tables from ``root``.
    Days that were undone stay out. A day before one that is done already is loaded in its place: later days are repeated.
    """
    house = Warehouse(spark, warehouse)
    repeat_waiting_days(house, root)
    for day in sorted(d.isoformat() for d in days):
        record = house.record()
        if day in record["runs"] or day in record.get("undone", []):
            continue
        if any(_is_day(run) and run > day for run in record["runs"]):
            _return_to_before(house, day)
        pipelines.run_strict(house, day, lambda: tables_of_day(spark, days[_dt.date.fromisoformat(day)]), root, stamp_of(day),
                             checked_rows_only=True)
        repeat_waiting_days(house, root)
    return house


def undo_day(house: Warehouse, day: _dt.date, root: str) -> None:
    """Take a dump day out of all tables, as if it had never been loaded; nothing changes if it was not.

    All tables return to the run before it together, and then the later days follow, each with one commit. Readers always
    see the complete tables of one run. A stopped undo goes on when it is called again.
    """
    if day.isoformat() in house.record()["runs"]:
        _return_to_before(house, day.isoformat(), undone=day.isoformat())
    repeat_waiting_days(house, root)


def _is_day(run: str) -> bool:
    return len(run) == len("2027-01-01")


def _return_to_before(house: Warehouse, day: str, undone: str | None = None) -> None:
    """Show all tables as they were before the first run of ``day`` or later; later days wait to be repeated."""
    now = house.record()
    later = {run: number for run, number in now["runs"].items() if _is_day(run) and run >= day}
    before = house.record(min(later.values()) - 1)
    tables = dict(before["tables"])
    for log in LOGS:  # logs keep what other runs have added since
        parts = {k: p for k, p in now["tables"][log]["parts"].items() if p["run"] not in later}
        tables[log] = {**now["tables"][log], "parts": parts}
    house.add_record({**before, "number": now["number"], "run": f"before {day}", "tables": tables,
                      "waiting": sorted([run, number] for run, number in later.items() if run != undone),
                      "undone": now.get("undone", []) + ([undone] if undone else [])})


def repeat_waiting_days(house: Warehouse, root: str) -> None:
    """Repeat the upserts of the days that wait, each from its own bronze and silver tables."""
    while waiting := house.record().get("waiting"):
        (day, number), *rest = waiting
        own = house.record(number)["tables"]
        with house.begin(day) as run:
            for table, entry in own.items():
                if table in LOGS:
                    parts = {k: p for k, p in entry["parts"].items() if p["run"] == day}
                    run.tables[table] = {**entry, "parts": {**run.tables[table]["parts"], **parts}}
                elif not table.startswith("gold/"):
                    run.tables[table] = entry
            pipelines.merge_gold(run, root, stamp_of(day))
            run.changes = {"waiting": rest}
