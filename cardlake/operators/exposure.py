"""Common point of purchase analysis: where cards were used shortly before their first fraud."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, date_diff, expr, struct, when

from cardlake.functions.transactions import is_fraud
from cardlake.operators.features import filter_with_event_date
from cardlake.operators.joins import prepare_lookup_table
from cardlake.schemas import CUSTOMER_KEY, MERCHANT_KEY


def count_exposed_customers(
    transactions: DataFrame, lookback_days: int = 7
) -> DataFrame:
    """Count each merchant's customers first defrauded 1 to `lookback_days` days after a purchase.

    A high share indicates where card details were stolen, which is rarely where the fraud occurs.
    Merchants with no exposed customers and rows without a valid event time are excluded.
    """
    first_frauds = (
        filter_with_event_date(transactions.filter(is_fraud()))
        .groupBy(*CUSTOMER_KEY)
        .agg(F.min("event_date").alias("first_fraud_date"))
    )
    is_exposure = date_diff("first_fraud_date", "event_date").between(1, lookback_days)
    return (
        filter_with_event_date(transactions)
        .join(prepare_lookup_table(first_frauds), list(CUSTOMER_KEY), "left")
        .groupBy(*MERCHANT_KEY)
        .agg(
            count_distinct(struct(*CUSTOMER_KEY)).alias("customer_count"),
            count_distinct(when(is_exposure, struct(*CUSTOMER_KEY))).alias(
                "exposed_count"
            ),
        )
        .filter("exposed_count > 0")
        .withColumn("exposed_share", expr("exposed_count / customer_count"))
    )
