"""Column expressions for transactions and fraud scores."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, expr, get, lit, split, xxhash64

from cardlake.schemas import MODEL_INPUTS, TOTAL_TYPE

# Amount bin labels, and the inclusive lower bounds in dollars of all bins after the first.
AMOUNT_BINS = ("low", "medium", "high", "very_high")
AMOUNT_BIN_EDGES = (10, 100, 1000)

# A transaction is flagged when its fraud probability is strictly greater than this threshold.
FLAG_THRESHOLD = 0.5


def is_fraud() -> Column:
    """Return whether a transaction is labelled as fraud."""
    return expr("class = 1")


def is_flagged() -> Column:
    """Return whether the model flagged a transaction. A null label counts as not flagged."""
    return expr("fraud_label <=> 1")


def is_valid_score() -> Column:
    """Return whether the fraud probability is within [0, 1] and neither null nor NaN."""
    return expr("fraud_probability IS NOT NULL AND fraud_probability BETWEEN 0 AND 1")


def fraud_label(probability_col: str = "fraud_probability") -> Column:
    """Return 1 if the probability exceeds `FLAG_THRESHOLD`, else 0."""
    return (col(probability_col) > FLAG_THRESHOLD).cast("int")


def amount_bin_index(edges: Sequence[int] = AMOUNT_BIN_EDGES) -> Column:
    """Return the amount's zero-based bin index, given ascending bin `edges`."""
    return expr(" + ".join(f"int(amount >= {edge})" for edge in edges))


def amount_bin(
    edges: Sequence[int] = AMOUNT_BIN_EDGES, labels: Sequence[str] = AMOUNT_BINS
) -> Column:
    """Return the amount's bin label. Lower bounds are inclusive."""
    if len(labels) != len(edges) + 1:
        raise ValueError("there must be one more bin name than there are edges")
    return get(lit(list(labels)), amount_bin_index(edges))


def surrogate_key(key_cols: Sequence[str]) -> Column:
    """Hash `key_cols` into a deterministic 64-bit surrogate key for a customer or merchant."""
    return xxhash64(*(normalize_negative_zero(name) for name in key_cols))


def normalize_negative_zero(name: str) -> Column:
    """Normalize -0.0 to 0.0 so that equal doubles have the same binary representation."""
    return expr(f"`{name}` + 0D")


def amount_sum(amount: Column | str = "amount") -> Column:
    """Aggregate amounts into an exact sum, returning 0 if there are none."""
    return coalesce(F.sum(amount), lit(0)).cast(TOTAL_TYPE)


def input_number(name: str) -> Column:
    """Cast a Silver column to a double model feature.

    `amount_bin` is encoded as its index. Other columns outside `MODEL_INPUTS` map null to 0.
    """
    if name == "amount_bin":
        return amount_bin_index().cast("double")
    return expr(
        f"double({name})" if name in MODEL_INPUTS else f"coalesce(double({name}), 0D)"
    )


def model_inputs(feature_cols: Sequence[str] = MODEL_INPUTS) -> Column:
    """Assemble features (by default the measures and the amount) into an array of doubles."""
    return array(*map(input_number, feature_cols))


def model_input_name(index: Column | str) -> Column:
    """Return the name of the feature at a zero-based index of `model_inputs`."""
    return get(split(lit(" ".join(MODEL_INPUTS)), " "), index)
