"""Join helpers for prefiltering large lookup tables and handling skewed join keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import greatest


def prepare_for_skew_join(lookup: DataFrame, join_key: str) -> DataFrame:
    """Make a table that was just joined or grouped on ``join_key`` eligible for skew join optimization.

    Spark splits skewed partitions only when both sides of the join come directly from a shuffle, and it skips
    the shuffle for a side already partitioned by the key. A no-op expression on the key forces that shuffle.
    """
    return lookup.withColumn(join_key, greatest(join_key, join_key))


def prefilter_lookup(df: DataFrame, lookup: DataFrame, join_key: str) -> DataFrame:
    """Filter a large ``lookup`` table to the keys in a materialized ``df``, and prepare it for a skew join.

    As long as ``df`` is small enough to broadcast, the lookup table is scanned without a shuffle.
    """
    distinct_keys = prepare_for_skew_join(df.select(join_key).distinct(), join_key)
    return prepare_for_skew_join(
        lookup.join(distinct_keys, join_key, "left_semi"), join_key
    )
