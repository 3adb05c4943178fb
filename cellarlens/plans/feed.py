"""Batch reports over the rating event feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellarlens.operators import feed as FD
from cellarlens.sources.tables import Tables


def late_event_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed events that arrived more than a day after they happened, or
    carry no event time, once per event."""
    return FD.late_events(FD.distinct_events(Tables(spark, data_dir).rating_feed))


def daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per wine and UTC day: on-time events, ratings, mean and withdrawals,
    computed over the whole feed at once (the batch form of the daily
    stream)."""
    return FD.daily_counts(FD.distinct_events(Tables(spark, data_dir).rating_feed))


def rating_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every opinion in the feed with the time span in which it was current,
    from which the ratings of any past moment can be read."""
    return FD.opinion_spans(Tables(spark, data_dir).rating_feed)
