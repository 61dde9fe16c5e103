"""Tests for results with no exact SQL equivalent: sketch error bounds, and the Markov model against brute force."""

import itertools
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shoplake.analytics.marketing import markov
from shoplake.analytics.marketing.queries import approx_channel_reach
from shoplake.analytics.marketing.reach import daily_reach_sketches, monthly_reach
from shoplake.analytics.traffic.queries import approx_stay_quantiles
from shoplake.analytics.traffic.sketches import (
    DWELL_TIME_QUANTILES,
    approx_heavy_hitters,
)
from shoplake.functions.times import timestamp_ntz_literal
from tests.support import (
    at,
    to_multiset,
    data_dir,
    collect_by_key,
    make_raw_table,
    run_duckdb_sql,
)


@pytest.fixture(params=["ordinary", "hostile"])
def folder(request, hostile_dir):
    return data_dir("sf0.01") if request.param == "ordinary" else hostile_dir


def compute_conversion_probability(journeys, removed_channel=None):
    """Compute the conversion probability of the journeys' Markov chain by fixed-point iteration."""
    transition_counts = Counter(
        transition for journey in journeys for transition in itertools.pairwise(journey)
    )
    outgoing_counts = Counter(source for source, _ in transition_counts.elements())
    probabilities = Counter(success=1)
    for _ in range(2000):
        previous = probabilities
        probabilities = Counter(success=1)
        for (source, target), count in transition_counts.items():
            if source != removed_channel:
                probabilities[source] += (
                    previous[target] * count / outgoing_counts[source]
                )
    return probabilities["start"]


def test_reach_has_exact_event_counts_and_user_counts_within_tolerance(spark, folder):
    exact = run_duckdb_sql(
        folder,
        """SELECT date_trunc('month', timestamp)::DATE AS month, channel_id, count(*), count(DISTINCT user_id)
           FROM clickstream WHERE user_id IS NOT NULL AND channel_id IS NOT NULL AND timestamp IS NOT NULL
           GROUP BY CUBE (month, channel_id)""",
    )
    actual = {row[:2]: row for row in approx_channel_reach(spark, folder).collect()}
    assert len(actual) == exact.num_rows
    for month, channel, event_count, user_count in (
        row.values() for row in exact.to_pylist()
    ):
        assert actual[month, channel].events == event_count
        assert actual[month, channel].approx_users == pytest.approx(
            user_count, rel=0.05, abs=2
        )


def test_reach_sketches_have_bounded_size_and_deduplicate_returning_users(spark):
    day_offset = F.make_dt_interval(F.floor(F.col("id") / 100_000).cast("int"))
    events = spark.range(300_000).select(
        (F.col("id") % 100_000).alias("user_id"),
        (timestamp_ntz_literal(at()) + day_offset).alias("timestamp"),
        F.lit(1).alias("channel_id"),
    )
    sketches = daily_reach_sketches(events)
    assert all(len(row.users) < 17_000 for row in sketches.collect())
    assert [
        row.approx_users for row in monthly_reach(sketches).collect()
    ] == pytest.approx([100_000] * 4, rel=0.03)


def test_dwell_time_quantiles_are_observed_values_within_rank_tolerance(spark, folder):
    exact = run_duckdb_sql(
        folder,
        """SELECT category_id, list(stay_duration) AS stays FROM clickstream
           JOIN (SELECT DISTINCT ON (product_id) * FROM products ORDER BY updated_at DESC NULLS LAST, arrived_at DESC)
           USING (product_id) WHERE user_id IS NOT NULL AND action = 'view' AND stay_duration >= 0 GROUP BY ALL""",
    )
    actual = {
        row.category_id: row for row in approx_stay_quantiles(spark, folder).collect()
    }
    assert len(actual) == exact.num_rows
    for category, dwell_times in (row.values() for row in exact.to_pylist()):
        assert actual[category].views == len(dwell_times)
        for name, quantile in DWELL_TIME_QUANTILES.items():
            estimate = actual[category][name]
            assert estimate in dwell_times
            assert (
                sum(duration <= estimate for duration in dwell_times)
                >= (quantile - 0.005) * len(dwell_times) - 1
            )
            assert (
                sum(duration < estimate for duration in dwell_times)
                <= (quantile + 0.005) * len(dwell_times) + 1
            )


def test_heavy_hitters_are_detected_when_cardinality_far_exceeds_sketch_capacity(spark):
    bucket = F.col("id") % 1250
    user_id = (
        F.when(bucket < 300, -1)
        .when(bucket < 310, -2)
        .when(bucket < 314, -3)
        .when(bucket < 1000, F.col("id"))
    )
    events = spark.range(0, 500_000, numPartitions=6).withColumns(
        {"user_id": user_id, "ip": F.lit(None).cast("string")}
    )
    actual = approx_heavy_hitters(events, ["user_id", "ip"])
    assert set(to_multiset(actual, "field", "total")) == {("user_id", 400_000)}
    assert collect_by_key(actual, "field_value", "approx_events") == pytest.approx(
        {"-1": 120_000, "-2": 4000}, abs=400
    )


@pytest.mark.usefixtures("large_scale")
def test_removal_effects_match_brute_force(spark):
    rng = random.Random(5)
    rows = [
        {
            "user_id": rng.choice([0, None, rng.randrange(40), rng.randrange(40)]),
            "timestamp": rng.choice([None, *(at(hours=hour) for hour in range(30))]),
            "channel_id": rng.choice([None, 1, 2, 3, 2**40]),
            "action": rng.choice(["view"] * 9 + ["Purchase", None, "purchase"]),
        }
        for _ in range(600)
    ]
    rows = [row for row in rows if (row["user_id"], row["action"]) != (0, "purchase")]
    rows += [*rows[:50], {"user_id": 99, "timestamp": at(), "channel_id": 8}]

    journeys = []
    for user in {row["user_id"] for row in rows} - {None}:
        user_events = [
            row for row in rows if row["user_id"] == user and row["timestamp"]
        ]
        first_purchase_ts = min(
            (
                row["timestamp"]
                for row in user_events
                if row.get("action") == "purchase"
            ),
            default=None,
        )
        touches = sorted(
            {
                (row["timestamp"], row["channel_id"])
                for row in user_events
                if row["channel_id"]
            }
        )
        if channels := [
            channel
            for ts, channel in touches
            if not first_purchase_ts or ts <= first_purchase_ts
        ]:
            journeys.append(
                ["start", *channels, "success" if first_purchase_ts else "failure"]
            )
    journey_counts = Counter(
        channel for journey in journeys for channel in set(journey[1:-1])
    )
    effects = {
        channel: 1
        - compute_conversion_probability(journeys, channel)
        / compute_conversion_probability(journeys)
        for channel in journey_counts
    }

    actual = markov.markov_channel_attribution(
        make_raw_table(spark, "clickstream", rows)
    )
    assert collect_by_key(actual, "channel_id", "journeys") == journey_counts
    assert collect_by_key(actual, "channel_id", "removal_effect") == pytest.approx(
        effects, abs=1e-10
    )
    shares = {
        channel: effect / sum(effects.values()) for channel, effect in effects.items()
    }
    assert collect_by_key(actual, "channel_id", "credit_share") == pytest.approx(
        shares, abs=1e-10
    )


def test_markov_attribution_assigns_no_credit_without_conversions(spark):
    events = make_raw_table(
        spark,
        "clickstream",
        [{"user_id": 1, "timestamp": at(), "channel_id": 2, "action": "view"}],
    )
    assert to_multiset(markov.markov_channel_attribution(events)) == {
        (2, 1, None, None): 1
    }


def test_markov_attribution_handles_thousands_of_channels(spark):
    # Each user arrives through a unique channel and then through channel 0, where half of the users convert.
    rows = [
        {
            "user_id": user,
            "timestamp": at(hours=hour),
            "channel_id": channel,
            "action": action,
        }
        for user in range(1, 2001)
        for hour, channel, action in (
            (0, user, "view"),
            (1, 0, "purchase" if user % 2 else "view"),
        )
    ]
    effects = collect_by_key(
        markov.markov_channel_attribution(make_raw_table(spark, "clickstream", rows)),
        "channel_id",
        "removal_effect",
    )
    assert effects == pytest.approx({0: 1.0} | dict.fromkeys(range(1, 2001), 1 / 2000))
