"""Header-aware parsing and validation of landed CSV files, read as a DataFrame of lines.

The streaming load maps fields by position and can't distinguish malformed values from missing ones. These functions
inspect the raw lines instead. They take a DataFrame with `file_path`, `line_no` (1 is the header) and `line_text`.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.functions.casts import parse_field, parse_fields
from shoplake.functions.measures import label_by_rules
from shoplake.functions.nulls import has
from shoplake.functions.text import csv_fields
from shoplake.operators.ordered import RunningAggregate, with_running_aggregates
from shoplake.operators.skew import skew_join
from shoplake.schemas import ARRIVED_AT, EVENT_FIELDS, HEADER_ALIASES
from shoplake.session import fits_broadcast
from shoplake.sources.csv_files import file_arrival_time
from shoplake.sources.scratch import materialize
from shoplake.sources.storage import Folder


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read all files under `folder` as numbered lines, with their relative paths and modification times.

    Large files are read and numbered in parallel across tasks.
    """
    lines_df = spark.read.text(folder, recursiveFileLookup=True).select(
        _relative_file_path(Folder(spark, folder)).alias("file_path"),
        file_arrival_time(),
        "_metadata.file_block_start",
        F.monotonically_increasing_id().alias("position"),
        F.col("value").alias("line_text"),
    )
    numbered_df = with_running_aggregates(
        lines_df,
        "file_path",
        ["file_block_start", "position"],
        F.col("file_block_start"),
        line_no=RunningAggregate(F.sum, F.lit(1)),
    )
    return numbered_df.select("file_path", "line_no", "line_text", ARRIVED_AT)


def is_record() -> Column:
    """Return a predicate for data lines: those after the header that are not empty or all spaces."""
    return (F.col("line_no") > 1) & (F.trim("line_text") != "")


def drop_headers(lines_df: DataFrame) -> DataFrame:
    """Return the data lines, excluding any that repeat their file's header."""
    records_df = skew_join(
        lines_df.filter(is_record()),
        _broadcastable_headers(lines_df),
        "file_path",
        "left",
    )
    return records_df.filter(~F.col("line_text").eqNullSafe(F.col("header"))).select(
        *lines_df.columns
    )


def parse_by_header(
    lines_df: DataFrame, fields: dict[str, str] = EVENT_FIELDS
) -> DataFrame:
    """Parse each data line into a typed event, locating fields by name in its file's header.

    Header aliases resolve to their canonical names. Fields that are missing or fail to parse are null.
    """
    aliases = F.create_map(
        *(F.lit(name) for pair in HEADER_ALIASES.items() for name in pair)
    )
    names = F.transform(
        csv_fields(F.col("header")),
        lambda name: F.coalesce(F.try_element_at(aliases, name), name),
    )
    layout = F.array(
        *(F.array_position("names", name).cast("int") - 1 for name in fields)
    )
    layouts_df = (
        _broadcastable_headers(lines_df)
        .withColumn("names", names)
        .select("file_path", layout.alias("layout"))
    )
    positions = {name: F.get("layout", index) for index, name in enumerate(fields)}
    raw_fields_df = with_fields(
        skew_join(_select_records(lines_df), layouts_df, "file_path", "left"), positions
    )
    return raw_fields_df.select("file_path", *parse_fields(fields))


def validate_lines(
    lines_df: DataFrame, fields: dict[str, str] = EVENT_FIELDS
) -> DataFrame:
    """Label each record with the `reason` a positional load would lose data from it, or null if it is valid.

    The reason is `header` for a repeated header, `field_count` if the line has fewer or more fields than its
    header, and otherwise the name of the first field that fails to parse.
    """
    headers_df = _broadcastable_headers(lines_df).withColumn(
        "width", F.size(csv_fields(F.col("header")))
    )
    typed_positions = {
        name: index for index, name in enumerate(fields) if fields[name] != "string"
    }
    failure_rules = {
        "header": F.col("line_text") == F.col("header"),
        "field_count": F.size("fields") != F.coalesce("width", F.lit(len(fields))),
        **{
            name: (F.col(name) != "") & parse_field(F.col(name), fields[name]).isNull()
            for name in typed_positions
        },
    }
    raw_fields_df = with_fields(
        skew_join(_select_records(lines_df), headers_df, "file_path", "left"),
        typed_positions,
    )
    return raw_fields_df.select(
        "file_path",
        "line_no",
        label_by_rules(failure_rules).alias("reason"),
        "line_text",
    )


def detect_header_drift(
    lines_df: DataFrame, fields: dict[str, str] = EVENT_FIELDS
) -> DataFrame:
    """Report each header position that differs from `fields` as `missing`, `extra`, `moved` or `renamed`."""
    name_pairs = F.arrays_zip(
        F.lit(list(fields)).alias("expected_name"),
        F.split("header", ",").alias("found_name"),
    )
    drift_rules = {
        "missing": ~has("found_name"),
        "extra": ~has("expected_name"),
        "moved": F.col("found_name").isin(list(fields)),
    }
    return (
        _select_headers(lines_df)
        .select("file_path", F.posexplode(name_pairs).alias("index", "names"))
        .select("file_path", (F.col("index") + 1).alias("field_no"), "names.*")
        .filter(~F.col("expected_name").eqNullSafe(F.col("found_name")))
        .withColumn("drift", label_by_rules(drift_rules, "renamed"))
    )


def _relative_file_path(folder: Folder) -> Column:
    """Return each row's file path relative to `folder`. Spark reports it as an encoded URI with scheme and host."""
    encoded_path = F.regexp_replace(
        "_metadata.file_path",
        rf"\A[^/]*(?://[^/]*)?(?:/[^/]*){{{folder.depth()}}}/",
        "",
    )
    return F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B")))


def _select_headers(lines_df: DataFrame) -> DataFrame:
    return lines_df.filter(F.col("line_no") == 1).select(
        "file_path", F.col("line_text").alias("header")
    )


def _broadcastable_headers(lines_df: DataFrame) -> DataFrame:
    """Return the headers, materialized if needed to broadcast, since the optimizer sizes them as the full input."""
    headers_df = _select_headers(lines_df)
    return headers_df if fits_broadcast(lines_df) else materialize(headers_df)


def _select_records(lines_df: DataFrame) -> DataFrame:
    return lines_df.filter(is_record()).select("file_path", "line_no", "line_text")


def with_fields(
    records_df: DataFrame, positions: Mapping[str, Column | int]
) -> DataFrame:
    """Split each line into a `fields` array, and add a string column for each entry in `positions`.

    Both steps use single-row generators, which the optimizer doesn't collapse into downstream operators.
    Otherwise a filter would re-split the line for every field, generating a method too large for the JVM to compile.
    """
    named_fields = F.struct(
        *(F.get("fields", position).alias(name) for name, position in positions.items())
    )
    split_df = records_df.withColumn(
        "fields", F.explode(F.array(csv_fields(F.col("line_text"))))
    )
    return split_df.select("*", F.inline(F.array(named_fields)))
