"""Skew-resistant joins for data where one customer, account or area has a large share of rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelake.functions.temporal import time_slot
from carelake.session import union_by_name

DEFAULT_SALT_BUCKETS = 64


def lookup(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Equi-join ``df`` to a lookup table in a way that lets Spark split hot keys across tasks.

    Spark broadcasts ``lookup_df`` if its measured size is small. Otherwise, adaptive query
    execution (AQE) splits skewed partitions, but only if both sides come directly from a shuffle.
    A lookup table that was just grouped by the join key does not, because its partitioning would
    be reused. Adding the key's hash to the join condition forces a new shuffle on both sides. It
    also lets the sort compare numbers instead of IDs that share a long prefix.
    """
    keys = [on] if isinstance(on, str) else list(on)
    key_aliases = {key: f"parent_{key}" for key in keys}
    cast_lookup_keys = (
        F.col(key_aliases[key]).cast(df.schema[key].dataType) for key in keys
    )
    hash_condition = F.xxhash64(*keys) == F.xxhash64(*cast_lookup_keys)
    key_conditions = [
        F.col(key) == F.col(lookup_key) for key, lookup_key in key_aliases.items()
    ]
    joined = df.join(
        lookup_df.withColumnsRenamed(key_aliases),
        [hash_condition, *key_conditions],
        how,
    )
    return joined.drop(*key_aliases.values())


def salted_join(
    events: DataFrame,
    audience: DataFrame,
    *,
    on: str,
    spread_by: str,
    num_salts: int = DEFAULT_SALT_BUCKETS,
) -> DataFrame:
    """Join a few events to a large audience, salting each join key into ``num_salts`` buckets.

    Adaptive query execution cannot help here: it detects skew by input size, whereas this join is
    skewed in its output, and it does not run in stateful streaming queries. Instead, the audience
    is salted by the ``spread_by`` column and each event is replicated for every salt value.
    """
    replicated_events = events.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1)))
    )
    salted_audience = audience.withColumn(
        "salt", F.pmod(F.hash(spread_by), F.lit(num_salts))
    )
    return replicated_events.join(salted_audience, [on, "salt"]).drop("salt")


def as_of_join(
    df: DataFrame,
    history: DataFrame,
    *,
    key: str,
    time: str,
    history_time: str,
    seconds: int,
) -> DataFrame:
    """Join each row to the latest history record for its key that is at most ``seconds`` old.

    A record with the same timestamp as the row matches. Timestamp ties are broken by the greatest
    values of the remaining columns, compared in order. Unmatched rows get nulls.

    To avoid a range join, time is bucketed into slots the length of the lookback window, and both
    sides are aggregated to one row per key and timestamp. Each slot also includes the last record
    of the previous slot, so a single forward fill resolves all of its timestamps. With whole-second
    timestamps, a window partition has at most one row per second of its slot, even for a hot key.
    """
    value_columns = [
        name for name in history.columns if name not in (key, history_time)
    ]
    history_struct = F.struct(history_time, *value_columns)
    slot = time_slot(history_time, seconds)
    current_slot = F.struct(slot.alias("slot"), F.col(history_time).alias(time))
    next_slot = F.struct(
        (slot + 1).alias("slot"), F.lit(None).cast("timestamp").alias(time)
    )
    history_rows = history.dropna(subset=[key, history_time]).select(
        key, F.inline(F.array(current_slot, next_slot)), history_struct.alias("found")
    )
    probe_rows = df.dropna(subset=[key, time]).select(
        key, time_slot(time, seconds).alias("slot"), time, F.lit(True).alias("asked")
    )
    timeline = (
        union_by_name([history_rows, probe_rows])
        .groupBy(key, "slot", time)
        .agg(F.max("found").alias("found"), F.max("asked").alias("asked"))
    )
    slot_window = Window.partitionBy(key, "slot").orderBy(F.asc_nulls_first(time))
    age_seconds = F.unix_seconds(time) - F.unix_seconds(F.col("found")[history_time])
    matches = (
        timeline.withColumn(
            "found", F.last("found", ignorenulls=True).over(slot_window)
        )
        .where(F.col("asked") & (age_seconds <= seconds))
        .select(key, time, "found.*")
    )
    return lookup(df, matches, [key, time])
