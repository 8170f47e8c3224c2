"""Incremental refresh and change reporting for customer documents, from the three change logs."""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, lit, struct, when
from pyspark.sql.types import LongType, StringType

from bankfolio.functions.addresses import is_in_country
from bankfolio.operators.changes import apply_changes, get_latest_changes
from bankfolio.operators.customers import filter_known_customers
from bankfolio.operators.sieve import apply_bloom_filter
from bankfolio.operators.skew import (
    HotKeys,
    drop_unmatched_hot_keys,
    find_hot_keys,
    lookup_join,
)
from bankfolio.plans.documents import documents_from_feeds
from bankfolio.plans.scoring import score_documents
from bankfolio.schemas import (
    ACCOUNTS,
    ADDRESSES,
    CUSTOMERS,
    FEEDS,
    SCORED_DOCUMENT,
    Feed,
    record,
)
from bankfolio.session import get_group_rows
from bankfolio.sources.keyed_table import KeyedTable
from bankfolio.sources.scratch import materialize, store_path
from bankfolio.sources.warehouse import Warehouse

FeedFrames = Mapping[Feed, DataFrame]

_PROGRESS_SCHEMA = record(customerId=StringType(), logRows=LongType())


def _build_scored_documents(
    feeds: Sequence[DataFrame], hot_ids: Sequence[HotKeys]
) -> DataFrame:
    return score_documents(documents_from_feeds(*feeds, hot_ids))


def _changed_customer_ids(logs: FeedFrames) -> DataFrame:
    """Return the `customerId` of every change log row, including duplicates."""
    return reduce(DataFrame.union, [log.select("customerId") for log in logs.values()])


class DocumentStore:
    """Scored documents, refreshed incrementally from the change logs.

    The store tracks the number of log rows applied per customer. Logs are append-only, so a
    different count means new changes, even if they arrived late or out of order. The raw feeds
    are bucketed by customer, so a refresh reads only the buckets of changed customers.
    """

    def __init__(self, spark: SparkSession, folder: str):
        in_place_table = partial(KeyedTable, spark, in_place=True)
        self._documents = in_place_table(
            f"{folder}/documents", SCORED_DOCUMENT, ["customerId"]
        )
        self._progress = KeyedTable(
            spark, f"{folder}/progress", _PROGRESS_SCHEMA, ["customerId"]
        )
        self._feeds = {
            feed: in_place_table(f"{folder}/{feed.table}", feed.schema, feed.key)
            for feed in FEEDS
        }
        # The stored feeds are immutable, so the hot keys found by the initial build remain valid.
        self._hot_ids: dict[Feed, HotKeys] = {}

    def initialize(self, feeds: FeedFrames) -> None:
        """Store the raw feeds and their documents if the documents table does not exist."""
        if not self._documents.exists():
            for feed, table in self._feeds.items():
                table.create(feeds[feed])
                self._hot_ids[feed] = find_hot_keys(feeds[feed], ["customerId"])
            self._progress.create()
            hot_ids = [self._hot_ids[feed] for feed in FEEDS]
            self._documents.create(
                _build_scored_documents([feeds[feed] for feed in FEEDS], hot_ids)
            )

    def refresh(self, logs: FeedFrames) -> int:
        """Rebuild customers with new changes in the complete `logs`, and return their count.

        Progress is committed last, so retrying an interrupted run rebuilds the same documents.
        """
        log_counts = (
            _changed_customer_ids(logs)
            .groupBy("customerId")
            .agg(count("*").alias("logRows"))
        )
        log_metrics = Observation()
        log_counts = log_counts.observe(
            log_metrics, F.sum("logRows").alias("total"), F.max("logRows").alias("most")
        )
        stale = materialize(
            log_counts.join(self._progress.read(), _PROGRESS_SCHEMA.names, "anti")
        )
        stale_count = stale.count()
        if stale_count:
            logs_skewed = log_metrics.get["most"] >= get_group_rows(stale.sparkSession)
            documents = self._rebuilt(
                stale, logs, log_metrics.get["total"], logs_skewed
            )
            self._documents.replace(stale, documents)
            self._progress.upsert(stale)
        return stale_count

    def read(self) -> DataFrame:
        return self._documents.read()

    def _rebuilt(
        self, stale: DataFrame, logs: FeedFrames, num_changes: int, logs_skewed: bool
    ) -> DataFrame:
        """Build up-to-date documents for the `stale` customers.

        `logs_skewed` means the `num_changes` log rows alone may have made a customer a hot key.
        """
        candidates, hot_customers = self._current_rows(CUSTOMERS, logs, stale)
        customers = materialize(
            filter_known_customers(materialize(candidates), stale, hot_customers)
        )
        # Tasks are sized for the three feeds combined, and each change may add a row.
        feeds = [customers]
        hot_ids = [
            replace(hot_customers, table_rows=hot_customers.table_rows + num_changes)
        ]
        for feed in (ACCOUNTS, ADDRESSES):
            # Bloom filter false positives have no match in `customers`, so the build drops them.
            records, hot_keys = self._current_rows(feed, logs, customers)
            if hot_keys or hot_customers or logs_skewed:
                # The build only reads the records more than once when there are hot keys.
                records = materialize(records)
            feeds.append(records)
            hot_ids.append(
                find_hot_keys(records, ["customerId"]) if logs_skewed else hot_keys
            )
        return _build_scored_documents(feeds, hot_ids)

    def _current_rows(
        self, feed: Feed, logs: FeedFrames, customers: DataFrame
    ) -> tuple[DataFrame, HotKeys]:
        """Return a feed's rows for `customers`, plus Bloom filter false positives, with its log applied.

        Also return those of `customers` that are hot keys in the stored feed.
        """
        table, key = self._feeds[feed], ["customerId"]
        stored = table.read(around=customers)
        hot_keys = (
            self._hot_ids[feed] if feed in self._hot_ids else find_hot_keys(stored, key)
        )
        stored, hot_keys = drop_unmatched_hot_keys(stored, customers, hot_keys)
        records, log = (
            apply_bloom_filter(df, customers, key) for df in (stored, logs[feed])
        )
        hot_record_keys = hot_keys
        if hot_keys and hot_keys.key != feed.key:
            # A record key can be hot only if its customer is, so sample only those buckets.
            hot_record_keys = find_hot_keys(
                table.read(around=customers.filter(hot_keys.match)), feed.key
            )
        return apply_changes(records, log, feed.key, hot_record_keys), hot_keys


def refresh_documents(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Refresh the stored scored documents, rebuilding only those affected by new changes.

    The result matches a full build from the feeds with all changes applied.
    """
    warehouse = Warehouse(spark, data_dir)
    store = DocumentStore(spark, store_path(spark, store_dir, "scored_documents"))
    store.initialize({feed: warehouse.feed(feed) for feed in FEEDS})
    store.refresh({feed: warehouse.changes(feed) for feed in FEEDS})
    return store.read()


def _before_after_rows(
    records: DataFrame, log: DataFrame, feed: Feed, customer_ids: DataFrame | None
) -> DataFrame:
    """Return distinct feed rows, flagging whether each exists `before` and `after` applying the log.

    Rows with no matching change are included only for the customers in `customer_ids`.
    """
    latest_changes = get_latest_changes(log, feed.key)
    changed_keys = latest_changes.select(*feed.key, "changeId")
    hot_keys = find_hot_keys(records, feed.key)
    if customer_ids is None:
        old = lookup_join(records, changed_keys, feed.key, "inner", hot_keys)
    else:
        old = lookup_join(
            filter_known_customers(records, customer_ids),
            changed_keys,
            feed.key,
            "left",
            hot_keys,
        )
    new = latest_changes.filter(~col("deleted")).select(
        *feed.columns, lit(False), lit(True)
    )
    is_unchanged = col("changeId").isNull()
    return (
        old.select(
            *feed.columns, lit(True).alias("before"), is_unchanged.alias("after")
        )
        .union(new)
        .groupBy(*feed.columns)
        .agg(bool_or("before").alias("before"), bool_or("after").alias("after"))
    )


def document_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report customers added, removed or changed by the logs, with their flag before and after.

    A customer has changed if their set of distinct rows differs in any feed. `flagBefore` is null
    for added customers, and `flagAfter` is null for removed customers.
    """
    warehouse = Warehouse(spark, data_dir)
    logs = {feed: warehouse.changes(feed) for feed in FEEDS}

    def diff_feed(
        feed: Feed, customer_ids: DataFrame | None, condition: Column
    ) -> DataFrame:
        """Flag per customer whether rows `changed` and any met `condition` before and after."""
        comparison = struct(
            bool_or(col("before") != col("after")).alias("changed"),
            bool_or(col("before") & condition).alias("before"),
            bool_or(col("after") & condition).alias("after"),
        )
        versions = _before_after_rows(
            warehouse.feed(feed), logs[feed], feed, customer_ids
        )
        return versions.groupBy("customerId").agg(comparison.alias(feed.name))

    customers = diff_feed(CUSTOMERS, _changed_customer_ids(logs), lit(True))
    accounts = diff_feed(ACCOUNTS, None, lit(True))
    addresses = diff_feed(
        ADDRESSES, _changed_customer_ids(logs), is_in_country(col("address"))
    )

    def false_if_null(field: str) -> Column:
        return coalesce(field, lit(False))

    existed_before = col("customers.before")
    exists_after = col("customers.after")
    status = (
        when(~existed_before, "added")
        .when(~exists_after, "removed")
        .otherwise("changed")
    )
    return (
        customers.join(accounts, "customerId", "left")
        .join(addresses, "customerId", "left")
        .select(
            "customerId",
            status.alias("status"),
            false_if_null("customers.changed").alias("nameChanged"),
            false_if_null("accounts.changed").alias("accountsChanged"),
            false_if_null("addresses.changed").alias("addressesChanged"),
            when(existed_before, false_if_null("addresses.before")).alias("flagBefore"),
            when(exists_after, false_if_null("addresses.after")).alias("flagAfter"),
        )
        .filter(col("nameChanged") | col("accountsChanged") | col("addressesChanged"))
    )
