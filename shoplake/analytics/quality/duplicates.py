"""Duplicate detection for user accounts and for records in redelivered landing files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.functions.measures import coalesce_zero, percentage
from shoplake.functions.nulls import has
from shoplake.functions.text import normalized_label
from shoplake.operators.skew import skew_join
from shoplake.operators.versions import current_users
from shoplake.schemas import ARRIVED_AT
from shoplake.sources.landing import drop_headers


def duplicate_accounts(users: DataFrame) -> DataFrame:
    """Return each account that has an email, with the number of `accounts` sharing it, ignoring case and padding.

    `first_user_id` is the account with the earliest signup; the others are flagged `is_duplicate`.
    Duplicate accounts split a customer's orders, which puts the customer in a lower segment.
    """
    email = normalized_label(F.col("email")).alias("email")
    accounts = (
        current_users(users, "email", "signup_date")
        .withColumn("email", email)
        .filter(has("email"))
    )
    first_user_id = F.min(F.struct(~has("signup_date"), "signup_date", "user_id"))[
        "user_id"
    ]
    email_groups = accounts.groupBy("email").agg(
        first_user_id.alias("first_user_id"), F.count("*").alias("accounts")
    )
    joined = skew_join(accounts, email_groups, "email", profile=users.select(email))
    is_duplicate = F.col("user_id") != F.col("first_user_id")
    return joined.select(
        "user_id",
        "email",
        "first_user_id",
        "accounts",
        is_duplicate.alias("is_duplicate"),
    )


def resent_landing_files(lines: DataFrame) -> DataFrame:
    """Find landing files that contain exact duplicates of records from an earlier file.

    Streaming ingestion tracks files by name, so it loads these records again. Header lines repeated in the
    middle of a file are not counted as records.
    """
    records = drop_headers(lines)
    counts = records.groupBy("line_text", "file_path").agg(
        F.min(ARRIVED_AT).alias(ARRIVED_AT), F.count("*").alias("n")
    )
    first_seen_counts = (
        counts.groupBy("line_text")
        .agg(F.min(F.struct(ARRIVED_AT, "file_path", "n")).alias("first"))
        .groupBy(F.col("first.file_path").alias("file_path"))
        .agg(F.sum("first.n").alias("original"))
    )
    resent_count = F.col("records") - coalesce_zero("original")
    return (
        records.groupBy("file_path")
        .agg(F.count("*").alias("records"))
        .join(first_seen_counts, "file_path", "left")
        .filter(resent_count > 0)
        .select("file_path", "records", resent_count.alias("resent"))
        .withColumn("resent_pct", percentage(F.col("resent"), F.col("records")))
    )
