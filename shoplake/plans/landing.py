"""Landing zone CSV jobs: load files with mixed schemas into one table and quarantine invalid lines."""

from pyspark.sql import DataFrame

from shoplake.functions.nulls import has
from shoplake.session import run_concurrently
from shoplake.sources.lake import overwrite_evolving, stage_overwrite
from shoplake.sources.landing import parse_by_header, validate_lines
from shoplake.sources.table import Table


def load_mixed_layouts(lines: DataFrame, table: Table) -> None:
    """Overwrite `table` with the events from all files, regardless of each file's columns or column order."""
    overwrite_evolving(parse_by_header(lines), table)


def quarantine_bad_lines(lines: DataFrame, accepted: Table, quarantine: Table) -> None:
    """Write valid records to `accepted`, and invalid records with their rejection `reason` to `quarantine`."""
    validated = validate_lines(lines)
    writes = [
        (validated.filter(~has("reason")).drop("reason"), accepted),
        (validated.filter(has("reason")), quarantine),
    ]
    for staged in run_concurrently(
        lines.sparkSession, lambda write: stage_overwrite(*write), writes
    ):
        staged.publish()
