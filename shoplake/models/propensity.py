"""Predict a session's purchase propensity from its first event."""

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.analytics.traffic.sessions import filter_session_events
from shoplake.functions.events import is_purchase
from shoplake.functions.literals import number_array
from shoplake.functions.times import timestamp_ntz_literal
from shoplake.models.logistic import fit_logistic_regression
from shoplake.sources.scratch import materialize

# Features of the session's first event. Its action and page are excluded because they can leak the label.
FIRST_EVENT_FEATURES = ("channel_id", "device", "is_login", "stay_band")
# Each feature is hashed into this many buckets, which bounds the model size regardless of cardinality.
FEATURE_BUCKETS = 1024
# Weight of the prior, in sessions, when smoothing a value's purchase rate toward the overall rate.
PRIOR_SESSIONS = 30


def session_purchase_propensity(events: DataFrame, cutoff: date) -> DataFrame:
    """Predict the purchase `probability` of each session from `cutoff` onward, training on earlier sessions.

    Each feature is target-encoded as the log odds of a purchase among training sessions with the same value, and a
    logistic regression combines the encoded features. Unseen values fall back to the overall odds.
    """
    sessions = materialize(_build_session_features(events))
    is_before_cutoff = F.col("timestamp") < timestamp_ntz_literal(cutoff)
    train_df = sessions.filter(is_before_cutoff)
    probability = fit_logistic_regression(
        train_df, _feature_log_odds(train_df), "purchased"
    )
    return sessions.filter(~is_before_cutoff).select(
        "session_id", "purchased", probability.alias("probability")
    )


def _feature_log_odds(train_df: DataFrame) -> list[Column]:
    buckets = [
        F.pmod(F.hash(name), F.lit(FEATURE_BUCKETS)) for name in FIRST_EVENT_FEATURES
    ]
    hashed = train_df.select(
        F.posexplode(F.array(*buckets)), F.col("purchased").cast("int")
    )
    session_counts = np.zeros((len(buckets), FEATURE_BUCKETS, 2))
    for feature_index, bucket, purchased, count in (
        hashed.groupBy(*hashed.columns).count().collect()
    ):
        session_counts[feature_index, bucket, purchased] = count
    class_counts = session_counts[0].sum(axis=0) + 1
    smoothed_counts = (
        session_counts + PRIOR_SESSIONS * class_counts / class_counts.sum()
    )
    log_odds = np.log(smoothed_counts[..., 1] / smoothed_counts[..., 0])
    return [
        number_array(odds.tolist(), "double")[bucket]
        for odds, bucket in zip(log_odds, buckets, strict=True)
    ]


def _build_session_features(events: DataFrame) -> DataFrame:
    """Return one row per session with its first event's timestamp and features, and the `purchased` label."""
    log2_duration_bin = F.floor(
        F.log2(F.when(F.col("stay_duration") > 0, F.col("stay_duration")))
    )
    return (
        filter_session_events(events)
        .withColumn("stay_band", log2_duration_bin)
        .groupBy("session_id")
        .agg(
            F.min(F.struct("timestamp", *FIRST_EVENT_FEATURES)).alias("opening"),
            (F.count_if(is_purchase()) > 0).alias("purchased"),
        )
        .select("session_id", "purchased", "opening.*")
    )
