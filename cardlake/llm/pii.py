"""PII detection and redaction using rules, candidate spans and gradient-boosted trees.

Four rules match unambiguous PII. Looser patterns generate additional candidate spans, which may
overlap. The trees score each candidate on its format and context, and a per-kind threshold tuned on
validation data determines whether it is accepted. The trees are compiled to SQL, so a corpus is
processed in a single projection of built-in functions, without a shuffle.
"""

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    concat,
    desc,
    exists,
    exp,
    explode,
    greatest,
    lead,
    least,
    lit,
    pmod,
    sort_array,
    struct,
    transform,
    upper,
    xxhash64,
)

from cardlake.errors import NotEnoughData
from cardlake.llm.documents import unused_column_name
from cardlake.llm.pii_candidates import (
    PII_KINDS,
    CANDIDATE_RECOGNIZERS,
    RULE_RECOGNIZERS,
    find_all_matches,
    features,
)
from cardlake.llm.spans import bind, merge_spans, replace_spans, prefix_scan
from cardlake.sources.scratch import materialize, scratch_scope

MAX_EXAMPLES = 50_000

_SPLIT_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)")


@dataclass(frozen=True)
class PiiModel:
    """The tree ensemble as SQL over the `candidate.features` array, with per-kind margin thresholds."""

    margin_sql: str
    thresholds: Mapping[str, float]


def _tree_to_sql(lines: Iterator[str]) -> str:
    """Convert the subtree starting at the next line of an MLlib debug string to SQL."""
    line = next(lines)
    if not (split := _SPLIT_PATTERN.search(line)):
        return f"{line.split()[-1]}D"
    left_sql = _tree_to_sql(lines)
    _ = next(lines)
    right_sql = _tree_to_sql(lines)
    return f"if(candidate.features[{split[1]}] <= {split[2]}D, {left_sql}, {right_sql})"


def margin_sql(model: GBTClassificationModel) -> str:
    """Return SQL for the weighted sum of the trees, which is half the log odds that a span is PII."""
    tree_exprs = (
        _tree_to_sql(iter(tree.toDebugString.splitlines()[1:])) for tree in model.trees
    )
    return " + ".join(
        f"{weight}D * {expr}" for weight, expr in zip(model.treeWeights, tree_exprs)
    )


def _match_to_span(match: Column, **extra_fields: Column) -> Column:
    fields = {name: match[name] for name in ("kind", "start", "end")} | extra_fields
    return struct(*(value.alias(name) for name, value in fields.items()))


def _candidate_spans() -> Column:
    matches = find_all_matches(col("text"), CANDIDATE_RECOGNIZERS)
    return transform(
        matches, lambda match: _match_to_span(match, features=features(match))
    )


def _tune_thresholds(validation_df: DataFrame, miss_cost: float) -> dict[str, float]:
    """For each kind, pick the midpoint between validation margins that minimizes error cost."""
    gains_df = validation_df.groupBy("candidate.kind", "margin").agg(
        F.expr(f"sum(label * {miss_cost} - (1 - label)) AS gain")
    )
    window = Window.partitionBy("kind").orderBy(desc("margin"))
    next_margin = coalesce(lead("margin").over(window), least("margin", lit(0.0)))
    thresholds_df = gains_df.select(
        "kind",
        F.sum("gain").over(window).alias("gain"),
        ((col("margin") + next_margin) / 2).alias("cut"),
    )
    return dict(
        thresholds_df.groupBy("kind").agg(F.max(struct("gain", "cut")).cut).collect()
    )


@scratch_scope()
def fit_pii_model(
    examples: DataFrame,
    *,
    max_examples: int = MAX_EXAMPLES,
    trees: int = 12,
    depth: int = 5,
    miss_cost: float = 2.0,
) -> PiiModel:
    """Train a model on rows of `text` with all their ground-truth `spans` (`kind`, `start`, `end`).

    A candidate is positive if it exactly matches a ground-truth span. Up to `max_examples`
    candidates are sampled by hash: 75% to train the trees and the rest to tune the thresholds,
    where a false negative costs as much as `miss_cost` false positives. Raises
    `NotEnoughData` unless the training split has both positive and negative candidates.
    """
    candidates_df = examples.select(
        "text", "spans", explode(_candidate_spans()).alias("candidate")
    )
    is_positive = exists(
        "spans", lambda span: _match_to_span(span) == _match_to_span(col("candidate"))
    )
    labelled_df = materialize(
        candidates_df.select(
            "candidate",
            is_positive.eqNullSafe(True).cast("double").alias("label"),
            xxhash64("text", "candidate").alias("draw"),
        )
    )
    downsampled_df = labelled_df.filter(
        pmod("draw", labelled_df.count() + 1) < max_examples
    )
    sample_df = materialize(downsampled_df.orderBy("draw").limit(max_examples))
    is_validation = pmod(xxhash64("draw"), 4) == 0
    feature_vector = array_to_vector("candidate.features")
    train_df = sample_df.filter(~is_validation).withColumn("features", feature_vector)
    if tuple(train_df.agg(F.min("label"), F.max("label")).first()) != (0, 1):
        raise NotEnoughData("the examples have to hold both true and false candidates")

    classifier = GBTClassifier(
        maxIter=trees, maxDepth=depth, stepSize=0.5, minInfoGain=1e-3, seed=42
    )
    margin_expr = margin_sql(classifier.fit(train_df))
    validation_df = sample_df.filter(is_validation).withColumn(
        "margin", F.expr(margin_expr)
    )
    return PiiModel(margin_expr, _tune_thresholds(validation_df, miss_cost))


def _drop_nested_spans(spans: Column) -> Column:
    """Drop model-predicted spans contained in another span, then sort by kind and start."""

    def sort_spans(items: Column, *keys: str) -> Column:
        def add_sort_key(span: Column) -> Column:
            values = {
                "rank": array_position(lit(list(PII_KINDS)), span.kind),
                "start": span.start,
                "longest": -span.end,
            }
            return struct(*(values[key].alias(key) for key in keys), span.alias("span"))

        return sort_array(transform(items, add_sort_key)).span

    def drop_contained(items: Column) -> Column:
        return bind(
            prefix_scan(items.end, greatest),
            lambda max_ends: F.filter(
                items, lambda span, i: span.by_rule | (span.end > max_ends[i])
            ),
        )

    return sort_spans(
        bind(sort_spans(spans, "start", "longest", "rank"), drop_contained),
        "rank",
        "start",
    )


def find_pii(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Detect PII in the full `text` and add the `spans` and `redacted` columns.

    Each span has a `kind` from `PII_KINDS`, a `start` and exclusive `end` in code points, `by_rule`
    and a `probability`. Spans are sorted by kind, then start. Rule-based spans are always kept,
    even if they overlap. A model-predicted span is dropped if another span contains it; for equal
    ranges, the kind listed first takes precedence. In `redacted`, each group of merged spans is
    replaced by the first span's `[KIND]`.

    Null or empty text has no spans and is returned unchanged. Rows are processed independently, so
    duplicate rows get the same result, and empty input returns no rows.
    All other columns are preserved unless an output column has the same name.
    """
    temp_col = unused_column_name(docs)
    threshold_cases = "".join(
        f"WHEN '{kind}' THEN {model.thresholds.get(kind, 0.0)}D " for kind in PII_KINDS
    )
    accepted = F.expr(f"""filter(
            transform({temp_col}, candidate -> struct(candidate AS span, {model.margin_sql} AS margin)),
            scored -> scored.margin >= CASE scored.span.kind {threshold_cases} END)""")
    rule_spans = transform(
        find_all_matches(col("text"), RULE_RECOGNIZERS),
        lambda match: _match_to_span(match, by_rule=lit(True), probability=lit(1.0)),
    )
    model_spans = transform(
        accepted,
        lambda scored: _match_to_span(
            scored.span,
            by_rule=lit(False),
            probability=1 / (1 + exp(-2 * scored.margin)),
        ),
    )
    spans_df = docs.withColumn(temp_col, _candidate_spans())
    spans_df = spans_df.withColumn(
        "spans", _drop_nested_spans(concat(rule_spans, model_spans))
    ).drop(temp_col)
    redacted = replace_spans(
        col("text"),
        merge_spans(col("spans"), opening=("start", "kind")),
        lambda span: concat(lit("["), upper(span.kind), lit("]")),
    )
    return spans_df.withColumn("redacted", redacted)
