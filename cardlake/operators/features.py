"""Transaction features based on event time, amount and history."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    cos,
    dayofweek,
    expr,
    isnotnull,
    lit,
    min_by,
    sin,
    struct,
    try_divide,
    unix_micros,
    when,
    zeroifnull,
)

from cardlake.functions.evaluation import once
from cardlake.functions.times import parse_event_time, utc_date, utc_hour
from cardlake.functions.transactions import (
    AMOUNT_BIN_EDGES,
    amount_bin,
    is_fraud,
    model_inputs,
)
from cardlake.operators.ordered import (
    running_max,
    running_sum,
    with_lookback,
    with_running,
)
from cardlake.schemas import (
    CUSTOMER_KEY,
    FEATURES,
    MERCHANT_KEY,
    SILVER_INPUTS,
    TOTAL_TYPE,
)

# Window size for the trailing mean, and the z-score above which an amount is flagged as high.
TRAILING_ROWS = 5
HIGH_ZSCORE = 2.0

# Time after a transaction until its label is considered available.
LABEL_DELAY = timedelta(days=7)

# Trailing means sort by the raw timestamp string, so rows with unparseable times are ordered too.
TRAILING_ORDER = ("event_timestamp", "event_id")


def with_time_features(transactions: DataFrame) -> DataFrame:
    """Add the UTC hour, the day of week (Sunday is 1) and a cyclical sin/cos encoding of the hour.

    All four are null if the event time cannot be parsed.
    """
    angle = col("transaction_hour") * (math.tau / 24)
    calendar_features = {
        "transaction_hour": utc_hour("_time"),
        "transaction_day_of_week": dayofweek(utc_date("_time")),
    }
    return (
        transactions.withColumn("_time", parse_event_time())
        .withColumns(calendar_features)
        .withColumns({"hour_sin": sin(angle), "hour_cos": cos(angle)})
        .drop("_time")
    )


def filter_with_event_date(transactions: DataFrame) -> DataFrame:
    """Keep transactions with a valid event time and add its UTC date as `event_date`."""
    event_date = once(utc_date(parse_event_time()))
    return transactions.withColumn("event_date", event_date).filter(
        "event_date IS NOT NULL"
    )


def with_amount_bin(
    transactions: DataFrame, edges: Sequence[int] = AMOUNT_BIN_EDGES
) -> DataFrame:
    """Add `amount_bin`: low, medium, high or very_high."""
    return transactions.withColumn("amount_bin", amount_bin(edges))


def _mean_amount(frame: WindowSpec) -> Column:
    return F.sum("amount").over(frame).cast("double") / F.count("*").over(frame)


def with_trailing_mean(
    transactions: DataFrame,
    size: int = TRAILING_ROWS,
    partition_by: Sequence[str] = (),
    row_count: int | None = None,
) -> DataFrame:
    """Add `avg_amount_last_<size>` and `window_rows` over a window ending at the current row."""

    def build_window_columns(window: WindowSpec) -> dict[str, Column]:
        frame = window.rowsBetween(1 - size, 0)
        return {
            f"avg_amount_last_{size}": _mean_amount(frame),
            "window_rows": F.count("*").over(frame).cast("int"),
        }

    return with_lookback(
        transactions,
        build_window_columns,
        order_by=TRAILING_ORDER,
        lookback=size - 1,
        partition_by=partition_by,
        row_count=row_count,
    )


def compute_affected_trailing_means(
    history: DataFrame, new_rows: DataFrame
) -> DataFrame:
    """Compute trailing means for `new_rows` and for existing rows whose window includes a new row.

    Ranges of `history` with no new rows are scanned but not shuffled or sorted.
    """

    def with_new_flag(df: DataFrame, is_new: bool) -> DataFrame:
        return df.select(*TRAILING_ORDER, "amount", lit(is_new).alias("is_new"))

    def build_window_columns(window: WindowSpec) -> dict[str, Column]:
        frame = window.rowsBetween(1 - TRAILING_ROWS, 0)
        return {
            "avg_amount_last_5": _mean_amount(frame),
            "_affected": F.max("is_new").over(frame),
        }

    combined = with_new_flag(history, False).unionByName(with_new_flag(new_rows, True))
    means = with_lookback(
        combined,
        build_window_columns,
        order_by=TRAILING_ORDER,
        lookback=TRAILING_ROWS - 1,
        near=col("is_new"),
    )
    return means.filter("_affected").select("event_id", "is_new", "avg_amount_last_5")


@dataclass(frozen=True)
class AmountStatistics:
    """Count, mean and sample standard deviation; the deviation is None if zero or undefined."""

    count: int
    mean: Fraction
    deviation: float | None


def compute_amount_statistics(transactions: DataFrame) -> AmountStatistics:
    """Compute amount statistics from exact sums in cents.

    Floating-point sums are nondeterministic and lose small differences between large amounts.
    A squared amount can have 36 digits, so each amount is split at the ninth digit and the three
    partial products are summed separately.
    """
    base = 10**9
    split_cents = transactions.selectExpr("bigint(amount * 100) AS cents").selectExpr(
        "cents", f"cents div {base} AS high", f"cents % {base} AS low"
    )
    terms = ("cents", "high * high", "high * low", "low * low")
    sums = split_cents.selectExpr(
        "count(cents)", *(f"sum(CAST({t} AS DECIMAL(19)))" for t in terms)
    )
    count, total, sum_high_sq, sum_cross, sum_low_sq = (
        int(value or 0) for value in sums.first()
    )
    numerator = (
        count * (sum_high_sq * base**2 + 2 * sum_cross * base + sum_low_sq) - total**2
    )
    stddev = (
        math.sqrt(Fraction(numerator, count * (count - 1) * 100**2))
        if numerator
        else None
    )
    return AmountStatistics(count, Fraction(total, 100 * max(count, 1)), stddev)


def _with_high_amount_flag(df: DataFrame, threshold: float) -> DataFrame:
    return df.withColumn("is_high_amount", col("amount_zscore") > threshold)


def with_zscore(
    transactions: DataFrame,
    statistics: AmountStatistics | None = None,
    threshold: float = HIGH_ZSCORE,
) -> DataFrame:
    """Add `amount_zscore` and `is_high_amount`, both null if the variance is zero or undefined.

    Uses `statistics` if provided; otherwise computes them from `transactions`.
    """
    statistics = statistics or compute_amount_statistics(transactions)
    mean_cents = round(statistics.mean * 100)
    remainder = float(statistics.mean - Fraction(mean_cents, 100))
    centred = (col("amount") - Decimal(mean_cents).scaleb(-2)).cast(
        "double"
    ) - remainder
    zscore = centred / lit(statistics.deviation).cast("double")
    return _with_high_amount_flag(
        transactions.withColumn("amount_zscore", zscore), threshold
    )


def with_silver_features(transactions: DataFrame, by_event: bool = False) -> DataFrame:
    """Add all eight Silver features to a materialized transactions table, shuffling its rows once.

    With `by_event`, rows are partitioned by the unique `event_id`, so a later join on that key
    needs no extra shuffle. The trailing mean then sorts only three columns.
    """
    statistics = compute_amount_statistics(transactions)
    if by_event:
        projected = transactions.select(*TRAILING_ORDER, "amount")
        means = with_trailing_mean(projected, row_count=statistics.count)
        means = means.selectExpr("event_id AS _id", "avg_amount_last_5")
        with_means = transactions.drop(*FEATURES).join(means, expr("event_id <=> _id"))
    else:
        with_means = with_trailing_mean(transactions, row_count=statistics.count)
    enriched = with_zscore(with_amount_bin(with_time_features(with_means)), statistics)
    return enriched.select(
        *(n for n in transactions.columns if n not in FEATURES), *FEATURES
    )


def feature_vectors(silver: DataFrame) -> DataFrame:
    """Return `event_id`, `class` and a `features` vector.

    The vector holds the model inputs followed by the eight Silver features, with nulls set to 0.
    """
    return silver.select(
        "event_id", "class", model_inputs(SILVER_INPUTS).alias("features")
    )


def zscores_as_of(transactions: DataFrame, threshold: float = HIGH_ZSCORE) -> DataFrame:
    """Compute point-in-time amount z-scores from strictly earlier transactions to avoid leakage.

    Rows without a valid event time get nulls and are excluded from the running statistics.
    """
    timestamped = transactions.select(
        "event_id", "amount", unix_micros(parse_event_time()).alias("_time")
    )
    row_count, first_amount = timestamped.agg(
        F.count("*"), min_by("amount", _time_order())
    ).first()
    # Shift by the first amount, which is in every non-empty window. This keeps the sums of squares
    # numerically stable, and exactly zero as long as all amounts are equal.
    shifted_amount = (col("amount") - (first_amount or Decimal(0))).cast("double")
    shifted = timestamped.select(
        "event_id", "_time", when(isnotnull("_time"), shifted_amount).alias("_x")
    )
    running_sums = {
        "_n": running_sum(expr("int(_x IS NOT NULL)"), include_ties=False),
        "_sum": running_sum(col("_x"), include_ties=False),
        "_squares": running_sum(expr("_x * _x"), include_ties=False),
    }
    zscores = with_running(
        shifted, running_sums, order_by="_time", row_count=row_count
    ).selectExpr(
        "event_id",
        "IF(_time IS NULL, NULL, coalesce(_n, 0)) AS prior_count",
        """IF(_n > 1 AND _squares > 0,
              try_divide(_x - _sum / _n, sqrt((_squares - _sum * _sum / _n) / (_n - 1))),
              NULL) AS amount_zscore""",
    )
    return _with_high_amount_flag(zscores, threshold)


def _time_order() -> Column:
    return when(isnotnull("_time"), struct("_time", "amount"))


def customer_velocity(transactions: DataFrame) -> DataFrame:
    """Compute the customer's rolling one-hour count and total amount at each transaction.

    Each transaction is added to the customer's running totals at its event time and subtracted an
    hour later, so the cost per row is constant regardless of how many rows are in the window.
    Rows without a valid event time get nulls.
    """
    hour_micros = timedelta(hours=1) // timedelta(microseconds=1)
    timestamped = transactions.withColumn("_time", unix_micros(parse_event_time()))
    deltas = timestamped.selectExpr(
        *CUSTOMER_KEY,
        f"""inline(array(
            named_struct('event_id', event_id, '_time', _time, '_step', 1, 'amount', amount),
            named_struct('event_id', NULL, '_time', _time + {hour_micros}, '_step', -1, 'amount', -amount)
        ))""",
        # Salt the expiry rows so that many with the same timestamp can be split across partitions.
        "hash(event_id) AS _spread",
    )
    running_totals = with_running(
        deltas,
        {
            "_count": running_sum(col("_step"), include_ties=True),
            "_amount": running_sum(col("amount"), include_ties=True),
            "_previous": running_max(
                expr("IF(_step = 1, _time, NULL)"), include_ties=False
            ),
        },
        partition_by=CUSTOMER_KEY,
        order_by="_time",
        row_count=2 * transactions.count(),
    )
    return running_totals.filter("_step = 1").selectExpr(
        "event_id",
        "IF(_time IS NULL, NULL, _count) AS count_last_hour",
        f"IF(_time IS NULL, NULL, CAST(_amount AS {TOTAL_TYPE})) AS amount_last_hour",
        "_time - _previous AS micros_since_previous",
    )


def merchant_fraud_history(
    transactions: DataFrame, delay: timedelta = LABEL_DELAY
) -> DataFrame:
    """Compute each transaction's merchant fraud rate from transactions more than `delay` earlier.

    Labels only become available after `delay`. Unlike the Gold fraud rate, this one uses only
    labels known at transaction time, so it can be used for training without label leakage. Rows
    without a valid event time get nulls and are excluded from the running counts.
    """
    # Emit two rows per transaction: a lookup at event time, and one counted after the label delay.
    timeline = transactions.withColumn(
        "_time", unix_micros(parse_event_time())
    ).selectExpr(
        "event_id",
        *MERCHANT_KEY,
        "class",
        f"posexplode(array(_time, _time + {delay // timedelta.resolution})) AS (_label, _time)",
    )
    has_event_time = isnotnull("_time")
    is_labelled = has_event_time & (col("_label") == 1)
    counts = {
        "prior_count": running_sum(is_labelled.cast("int"), include_ties=False),
        "prior_frauds": running_sum(
            (is_labelled & is_fraud()).cast("int"), include_ties=False
        ),
    }
    row_count = 2 * transactions.count()
    return (
        with_running(
            timeline,
            counts,
            partition_by=MERCHANT_KEY,
            order_by="_time",
            row_count=row_count,
        )
        .filter("_label = 0")
        .select(
            "event_id",
            *(when(has_event_time, zeroifnull(name)).alias(name) for name in counts),
        )
        .withColumn("prior_fraud_rate", try_divide("prior_frauds", "prior_count"))
    )
