"""Sources and sinks: raw tables, TSV dumps, snapshots, versions, CSV exports."""

from reelhouse.sources.raw import MissingTableError, read_raw, read_table, read_tsv, read_tsv_verbatim
from reelhouse.sources.tables import (
    export_csv,
    flatten_arrays,
    latest_version_path,
    publish_version,
    read_csv_export,
    read_latest,
    read_snapshot,
    write_append,
    write_snapshot,
)

__all__ = [
    "MissingTableError",
    "export_csv",
    "flatten_arrays",
    "latest_version_path",
    "publish_version",
    "read_csv_export",
    "read_latest",
    "read_raw",
    "read_snapshot",
    "read_table",
    "read_tsv",
    "read_tsv_verbatim",
    "write_append",
    "write_snapshot",
]
