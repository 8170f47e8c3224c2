"""Apply a change data capture (CDC) log to a feed.

Each change is a full-record upsert or a delete. The latest change per key, ordered by `changedAt`
and then `changeId`, takes effect. Duplicates and arrival order do not affect the result.
"""

from collections.abc import Sequence
from datetime import timedelta
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from bankfolio.operators.skew import HotKeys, lookup_join

CHANGE_ORDER = ("changedAt", "changeId")


def get_latest_changes(changes: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the latest change for each key, including deletes."""
    value_columns = [
        column for column in changes.columns if column not in (*key, *CHANGE_ORDER)
    ]
    latest = F.max(struct(*CHANGE_ORDER, *value_columns)).alias("newest")
    return changes.groupBy(*key).agg(latest).select(*key, "newest.*")


def apply_changes(
    df: DataFrame, changes: DataFrame, key: Sequence[str], hot: HotKeys | None = None
) -> DataFrame:
    """Apply upserts and deletes, leaving at most one row per changed key and other rows as is."""
    unchanged = lookup_join(df, changes.select(*key).distinct(), key, "anti", hot)
    latest = get_latest_changes(
        changes.select(*df.columns, *CHANGE_ORDER, "deleted"), key
    )
    return latest.filter(~col("deleted")).select(*df.columns).unionByName(unchanged)


def split_by_arrival_time(changes: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split a log into equal `loggedAt` intervals, earliest first. Return [] for an empty log."""
    arrival = col("loggedAt")
    min_ts, max_ts = changes.agg(F.min(arrival), F.max(arrival)).first()
    if min_ts is None:
        return []
    step = (max_ts - min_ts) // num_batches + timedelta(microseconds=1)
    bounds = [
        lit(str(min_ts + step * i)).cast("timestamp_ntz")
        for i in range(num_batches + 1)
    ]
    return [
        changes.filter((arrival >= start) & (arrival < end))
        for start, end in pairwise(bounds)
    ]
