"""Identity resolution: group accounts into households by shared sessions or IP addresses."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.functions.nulls import has
from shoplake.operators.graph import connected_components
from shoplake.operators.ranking import top_k_per_group
from shoplake.operators.skew import skew_join

# A session or IP shared by more users than this is considered public (e.g. a corporate gateway) and is ignored.
MAX_USERS_PER_IDENTIFIER = 10


def linked_user_groups(
    events: DataFrame,
    identifier_cols: Sequence[str] = ("session_id", "ip"),
    max_users: int = MAX_USERS_PER_IDENTIFIER,
) -> DataFrame:
    """Return each user's `group_id` and `group_size`, linking users transitively through shared identifiers.

    `group_id` is the minimum user id in the connected component.
    """
    user_events = events.filter(has("user_id"))
    components = connected_components(
        _build_user_edges(user_events, identifier_cols, max_users)
    )
    groups = components.groupBy("component").agg(
        F.min("node").alias("group_id"), F.count("*").alias("group_size")
    )
    members = skew_join(components, groups, "component").withColumnRenamed(
        "node", "user_id"
    )
    return (
        user_events.select("user_id")
        .distinct()
        .join(members, "user_id", "left")
        .select(
            "user_id",
            F.coalesce("group_id", "user_id").alias("group_id"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
        )
    )


def _build_user_edges(
    events: DataFrame, identifier_cols: Sequence[str], max_users: int
) -> DataFrame:
    """Build a star graph per non-public identifier, with edges from its minimum user id to each of its users."""
    user_identifiers = (
        events.unpivot("user_id", list(identifier_cols), "kind", "clue")
        .filter(has("clue"))
        .distinct()
    )
    # max_users + 1 users are enough to detect a public identifier, so no task has to collect all of its users.
    shared_identifiers = (
        top_k_per_group(user_identifiers, ["kind", "clue"], max_users + 1, ["user_id"])
        .groupBy("kind", "clue")
        .agg(F.collect_list("user_id").alias("users"))
        .filter(F.size("users").between(2, max_users))
    )
    return shared_identifiers.select(
        F.array_min("users").alias("source"), F.explode("users").alias("target")
    )
