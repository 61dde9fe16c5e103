"""CSV export of events, and batch reads of the exported files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.schemas import ARRIVED_AT, EVENT_FIELDS, to_ddl

# Exports must preserve arbitrary text, so quoted fields may span lines, which makes the files non-splittable.
# Quotes inside a quoted field are escaped by doubling, and backslashes are literal.
EXPORT_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    # This defaults to the NUL character, which the parser would then drop from quoted text.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
    "lineSep": "\n",
}

EXPORT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
ROWS_PER_EXPORT_FILE = 500_000


def csv_export(
    events_df: DataFrame,
    folder: str,
    fields: dict[str, str] = EVENT_FIELDS,
    rows_per_file: int = ROWS_PER_EXPORT_FILE,
) -> None:
    """Append events to `folder` as CSV files with a header. Nulls and empty strings both become empty fields."""
    events_df.select(*fields).write.options(
        **EXPORT_DIALECT,
        timestampNTZFormat=EXPORT_TIME_FORMAT,
        timestampFormat=EXPORT_TIME_FORMAT,
        emptyValue="",
        maxRecordsPerFile=rows_per_file,
    ).csv(folder, mode="append")


def read_export(
    spark: SparkSession, folder: str, fields: dict[str, str] = EVENT_FIELDS
) -> DataFrame:
    """Read the events that `csv_export` wrote to `folder`."""
    return spark.read.options(**EXPORT_DIALECT).schema(to_ddl(fields)).csv(folder)


def file_arrival_time() -> Column:
    """Return the modification time of each row's source file as `arrived_at`."""
    return (
        F.col("_metadata.file_modification_time")
        .cast("timestamp_ntz")
        .alias(ARRIVED_AT)
    )
