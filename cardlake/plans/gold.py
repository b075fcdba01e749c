"""Build the four Gold tables and update customer totals incrementally."""

import logging
from functools import partial, reduce
from operator import call

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from cardlake.errors import DataValidationError
from cardlake.functions.transactions import is_valid_score
from cardlake.operators.features import with_silver_features, with_time_features
from cardlake.operators.joins import filter_new_events
from cardlake.operators.payload import clean_events
from cardlake.operators.scores import with_latest_score
from cardlake.operators.totals import (
    TOTALS_MERGE_EXPRS,
    aggregate_by_customer,
    aggregate_by_hour,
    aggregate_by_merchant,
    rollup_aggregates,
    total_aggregates,
    aggregate_totals,
    with_fraud_rate,
)
from cardlake.schemas import CUSTOMER_KEY, FEATURES
from cardlake.session import run_in_parallel
from cardlake.sources.datasets import create_small_df
from cardlake.sources.scratch import staged
from cardlake.sources.tables import Table, open_table

log = logging.getLogger(__name__)

FRAUD_SCORES = "gld_fraud_scores"
BY_CUSTOMER = "gld_agg_by_customer"
BY_MERCHANT = "gld_agg_by_merchant"
BY_HOUR = "gld_agg_by_hour"


def build_fraud_scores(silver: DataFrame, scores: DataFrame) -> DataFrame:
    """Return each scored transaction with its latest score, deriving features if any are missing."""
    if not set(FEATURES) <= set(silver.columns):
        silver = with_silver_features(silver, by_event=True)
    return with_latest_score(silver, scores)


def _validate_probabilities(scored: DataFrame) -> None:
    if not scored.filter(~is_valid_score()).isEmpty():
        raise DataValidationError(f"{FRAUD_SCORES} holds a probability outside 0..1")


def _validate_hour_count(by_hour: DataFrame) -> None:
    if (count := by_hour.count()) != 24:
        raise DataValidationError(f"{BY_HOUR} has {count} rows instead of 24")


class Gold:
    """Manages the tables in the Gold folder. Any validation runs before a table is replaced.

    `silver` arguments also accept typed transactions without features.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def table(self, name: str) -> Table:
        return open_table(self.spark, f"{self.folder}/{name}")

    def write_fraud_scores(self, scored: DataFrame) -> None:
        self.table(FRAUD_SCORES).overwrite(scored, _validate_probabilities)

    def write_customers(self, silver: DataFrame) -> None:
        self.table(BY_CUSTOMER).overwrite(aggregate_by_customer(silver))

    def write_merchants(self, silver: DataFrame) -> None:
        self.table(BY_MERCHANT).overwrite(aggregate_by_merchant(silver))

    def write_hours(self, silver: DataFrame) -> None:
        if "transaction_hour" not in silver.columns:
            silver = with_time_features(silver)
        self.table(BY_HOUR).overwrite(aggregate_by_hour(silver), _validate_hour_count)

    def build(self, silver: DataFrame, scored: DataFrame) -> DataFrame:
        """Overwrite all four tables, log the overall fraud rate and return the `summary`.

        `scored` holds the rows of `silver` that have a score, as returned by `build_fraud_scores`.
        """
        writes = [
            partial(self.write_fraud_scores, scored),
            partial(self.write_customers, silver),
            partial(self.write_merchants, silver),
            partial(self.write_hours, silver),
        ]
        run_in_parallel(self.spark, call, writes)
        summary = self.summary()
        rows = summary.collect()
        totals = next(row for row in rows if row.table_name == BY_MERCHANT)
        log.info(
            "Gold covers %d transactions with a fraud rate of %.3f%%",
            totals.transaction_count,
            100 * totals.fraud_count / max(totals.transaction_count, 1),
        )
        return create_small_df(self.spark, summary.schema.toDDL(), rows)

    def summary(self) -> DataFrame:
        """Return the row count and transaction totals of each Gold table."""

        def summarize(name: str) -> DataFrame:
            total_exprs = (
                total_aggregates() if name == FRAUD_SCORES else rollup_aggregates()
            )
            metadata_exprs = [
                lit(name).alias("table_name"),
                F.count("*").alias("row_count"),
            ]
            return self.table(name).read().agg(*metadata_exprs, *total_exprs)

        names = (FRAUD_SCORES, BY_CUSTOMER, BY_MERCHANT, BY_HOUR)
        return reduce(DataFrame.union, map(summarize, names))


def initialize_customer_totals(history: DataFrame, customers: Table) -> None:
    """Overwrite `customers` with the totals of `history`, ready for `add_to_customer_totals`."""
    zero = lit(0).cast("long")
    counters = {"added_count": zero, "delivery_no": zero}
    customers.overwrite(aggregate_totals(history, CUSTOMER_KEY).withColumns(counters))


def add_to_customer_totals(
    history: DataFrame, bronze: DataFrame, customers: Table, ledger: Table
) -> None:
    """Update `customers` with the Bronze events that are not in `history` or already applied.

    New events are first appended to `ledger` with a batch number (`delivery_no`), which the totals
    store as a high-water mark. If a run fails between the two writes, the next run applies the
    pending events without double counting.
    """
    seen_ids = history.select("event_id")
    delivery_no = 1
    if ledger.exists():
        seen_ids = seen_ids.union(ledger.read().select("event_id"))
        delivery_no += _get_last_delivery_no(ledger)
    with staged(
        clean_events(bronze, ["event_id", *CUSTOMER_KEY, "amount", "class"])
    ) as incoming_events:
        new_events = filter_new_events(incoming_events, seen_ids)
        ledger.append(
            new_events.withColumn("delivery_no", lit(delivery_no).cast("long"))
        )

    pending = ledger.read().filter(
        col("delivery_no") > _get_last_delivery_no(customers)
    )
    increments = pending.groupBy(*CUSTOMER_KEY).agg(
        *total_aggregates(),
        F.count("*").alias("added_count"),
        F.max("delivery_no").alias("delivery_no"),
    )
    update_exprs = {
        **TOTALS_MERGE_EXPRS,
        "added_count": "old.added_count + new.added_count",
    }
    customers.merge(with_fraud_rate(increments), CUSTOMER_KEY, update=update_exprs)


def _get_last_delivery_no(table: Table) -> int:
    return table.read().agg(F.max("delivery_no")).first()[0] or 0
