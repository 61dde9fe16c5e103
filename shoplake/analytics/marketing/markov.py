"""Data-driven attribution by removal effect: the drop in conversion probability when a channel is removed.

Journeys are modeled as a first-order Markov chain (Anderl et al., 2016). Transitions are counted across all
journeys, and the chain is solved on the sparse transition table regardless of channel cardinality.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.analytics.marketing.attribution import (
    get_valid_touchpoints,
    get_first_purchases,
)
from shoplake.functions.measures import safe_divide, sum_columns
from shoplake.functions.nulls import has
from shoplake.operators.chains import expected_visits
from shoplake.operators.ordered import time_slices, with_previous
from shoplake.operators.skew import skew_join
from shoplake.sources.scratch import materialize

REMOVAL_EFFECT_EPSILON = 1e-12

_SUCCESS = "success"


def markov_channel_attribution(events: DataFrame) -> DataFrame:
    """Compute each channel's number of `journeys`, `removal_effect` and normalized `credit_share`.

    A journey is a user's distinct touchpoints up to their first purchase, or all of them if they never convert.
    """
    transitions = materialize(_count_user_transitions(events))
    channels = materialize(
        _channel_totals(transitions).withColumn(
            "state", F.col("channel_id").cast("string")
        )
    )
    visits = expected_visits(
        _build_transition_matrix(transitions, channels)
    ).withColumnRenamed("target", "state")
    self_visits = visits.filter(F.col("source") == F.col("state")).select(
        "state", F.col("visits").alias("returns")
    )
    success_probs = visits.filter(F.col("source") == _SUCCESS).select(
        "state", F.col("visits").alias("succeeds")
    )

    # Removing a channel loses the conversions of all walks that reach it; each visits it `returns` times on average.
    lost_conversions = F.col("touches") / F.col("returns") * F.col("succeeds")
    effect = safe_divide(
        lost_conversions, F.lit(channels.agg(F.sum("conversions")).first()[0])
    )
    effect = (
        F.when(effect < REMOVAL_EFFECT_EPSILON, 0.0)
        .otherwise(effect)
        .alias("removal_effect")
    )
    effects = (
        channels.join(self_visits, "state")
        .join(success_probs, "state")
        .select("channel_id", "journeys", effect)
    )
    total_effect = effects.agg(F.sum("removal_effect")).first()[0]
    return effects.withColumn(
        "credit_share", safe_divide(F.col("removal_effect"), F.lit(total_effect))
    )


def _build_transition_matrix(transitions: DataFrame, channels: DataFrame) -> DataFrame:
    """Compute the transition probabilities between channels and into the success state.

    Zero-probability entries are added for the state pairs whose expected visits are needed.
    """
    state = F.col("state")
    success = F.lit(_SUCCESS)
    zero_prob = F.lit(0.0)
    counts = transitions.groupBy(
        F.col("source").cast("string").alias("state"), "channel_id"
    ).agg(*sum_columns("steps"))
    matrix = skew_join(counts, channels.select("state", "touches"), "state").select(
        state, F.col("channel_id").cast("string"), F.col("steps") / F.col("touches")
    )
    to_success = state, success, F.col("conversions") / F.col("touches")
    for entry in (
        to_success,
        (state, state, zero_prob),
        (success, state, zero_prob),
        (success, success, zero_prob),
    ):
        matrix = matrix.union(channels.select(*entry))
    return (
        matrix.toDF("source", "target", "chance")
        .groupBy("source", "target")
        .agg(*sum_columns("chance"))
    )


def _count_user_transitions(events: DataFrame) -> DataFrame:
    """Return the count and latest timestamp of each channel transition per user. `source` is null at journey start."""
    touches = get_valid_touchpoints(events)
    journeys = (
        skew_join(touches, get_first_purchases(events), "user_id", "left")
        .filter(~has("converted_at") | (F.col("timestamp") <= F.col("converted_at")))
        .select(
            "user_id", "timestamp", "channel_id", has("converted_at").alias("converted")
        )
    )
    return (
        with_previous(
            journeys,
            "user_id",
            ["timestamp", "channel_id"],
            time_slices(touches, "user_id"),
        )
        .groupBy(
            "user_id",
            "converted",
            F.col("previous.channel_id").alias("source"),
            "channel_id",
        )
        .agg(F.count("*").alias("steps"), F.max("timestamp").alias("timestamp"))
    )


def _channel_totals(transitions: DataFrame) -> DataFrame:
    """Count each channel's `touches`, the `journeys` that contain it and its last-touch `conversions`."""
    user_channels = transitions.groupBy("user_id", "converted", "channel_id").agg(
        F.max("timestamp").alias("timestamp"), F.sum("steps").alias("touches")
    )
    sort_key = F.struct("timestamp", "channel_id")
    is_converting_touch = F.col("converted") & (
        sort_key == F.max(sort_key).over(Window.partitionBy("user_id"))
    )
    return (
        user_channels.withColumn("closes", is_converting_touch)
        .groupBy("channel_id")
        .agg(
            F.count("*").alias("journeys"),
            F.count_if("closes").alias("conversions"),
            *sum_columns("touches")
        )
    )
