"""Reconstruct email and forum threads where quoted text is the only link between messages.

Passages are normalised and hashed, and each quoted passage is matched to the latest earlier message
that contains it unquoted. Most replies quote their parent in full, so a single hash links them.
Only the remaining quotes are split into sentences per quote level, and the message that contributes
the most matching text becomes the parent. Skewed keys, such as a passage found in a third of all
messages, are spread across tasks and are never joined to every possible source.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    btrim,
    coalesce,
    col,
    concat_ws,
    explode,
    explode_outer,
    expr,
    format_string,
    isnotnull,
    isnull,
    length,
    lit,
    lower,
    min_by,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    struct,
    transform,
    unix_micros,
    when,
    xxhash64,
)

from cardlake.functions.evaluation import once
from cardlake.operators.joins import prepare_lookup_table
from cardlake.operators.ordered import running_max, with_running
from cardlake.sources.scratch import (
    materialize,
    create_scratch_folder,
    scratch_scope,
    write_and_reload,
)

MIN_SHARE = 0.5
MAX_TURNS = 256

# These patterns treat only LF as a line terminator. Possessive quantifiers keep them to linear time
# and constant stack space, regardless of message length or quote depth.
_QUOTE_MARKER = r"(?md)(?:^|\G)[ \t]*+>"
_QUOTE_BLOCK = r"(?md)^(?:>.*+\n?)++"
_FIRST_LEVEL_LINE = r"(?md)^>(?!>)(.++)"
_PARAGRAPH = r"(?md)^(>*+)[^\S\n]*+.++(?:\n\1(?!>)[^\S\n]*+.++)*+"
_SENTENCE_END = r"[.!?:]\s"
# Email client attribution line ("On ... wrote:") in English, German, French and Spanish. It
# matches only if one of the next two lines has a deeper quote level.
_ATTRIBUTION = (
    r"(?md)^(>*+)(?:(?<=>) )?(?:On|Am|Le|El) (?=.*(?:wrote|schrieb|a écrit|escribió))"
    r".*:[^\S\n]*+\n(?=(?:.*+\n)?\1>)"
)


def _normalize_quotes(text: Column) -> Column:
    """Remove attribution lines and normalise each line's prefix to one `>` per quote level."""
    lf_text = replace(coalesce(text, lit("")), lit("\r\n"), lit("\n"))
    return regexp_replace(regexp_replace(lf_text, _QUOTE_MARKER, ">"), _ATTRIBUTION, "")


def _strip_quotes(normalized_text: Column) -> Column:
    return btrim(regexp_replace(normalized_text, _QUOTE_BLOCK, ""), lit(" \t\r\n"))


def _normalize_text(text: Column) -> Column:
    """Lowercase the text and keep only letters and digits."""
    # Most removed characters are spaces, which a literal replace handles faster than a regex.
    return regexp_replace(lower(replace(text, lit(" "))), r"[^a-z\p{L}\p{N}]", "")


def _build_outlines(keyed_df: DataFrame) -> DataFrame:
    """Collapse each quote block in `text` to a single `>` and add two hash columns.

    `written` hashes the unquoted words and is null if there are none. `quoted` hashes the first
    quote level and is null if the message has no quotes.
    """
    parsed_df = keyed_df.select(
        "message", "role", once(_normalize_quotes(col("text"))).alias("tidied")
    )
    first_level = array_join(
        regexp_extract_all("tidied", lit(_FIRST_LEVEL_LINE), 1), "\n"
    )
    parsed_df = parsed_df.withColumn(
        "text", regexp_replace("tidied", _QUOTE_BLOCK, ">\n")
    )
    parsed_df = parsed_df.withColumn("words", _normalize_text(col("text")))
    has_quote = col("text").startswith(">") | col("text").contains("\n>")
    return parsed_df.select(
        "message",
        "role",
        "text",
        when(col("words") != "", xxhash64("words")).alias("written"),
        when(has_quote, xxhash64(_normalize_text(first_level))).alias("quoted"),
    )


def _split_sentences(parsed_df: DataFrame) -> DataFrame:
    """Return each normalised sentence's hash, quote `level` and length (`weight`).

    Consecutive lines of the same level are split together, so line wrapping has no effect.
    """
    paragraphs = regexp_extract_all("text", lit(_PARAGRAPH), 0)
    paragraphs_df = parsed_df.select("message", explode_outer(paragraphs).alias("text"))
    with_level_df = paragraphs_df.withColumn(
        "level", length(regexp_extract("text", "^>*+", 0))
    )
    sentences_df = with_level_df.withColumn(
        "text", explode(split("text", _SENTENCE_END))
    )
    normalized_df = sentences_df.withColumn(
        "text", once(_normalize_text(col("text")))
    ).filter("text != ''")
    return normalized_df.selectExpr(
        "xxhash64(text) AS passage", "message", "level", "length(text) weight"
    )


def _find_quote_sources(passages_df: DataFrame) -> DataFrame:
    """Return each quoted passage with its latest earlier source message as `parent`."""
    latest_source = running_max(
        when(col("level") == 0, col("message")), include_ties=False
    )
    timestamped_df = passages_df.withColumn("sent_at", col("message.sent_at"))
    with_parent_df = with_running(
        timestamped_df,
        {"parent": latest_source},
        order_by="sent_at",
        partition_by=["passage"],
    )
    return with_parent_df.filter("level > 0")


def _match_full_quotes(outlines_df: DataFrame) -> DataFrame:
    """Match each quoting `message` to the `parent` it quotes in full, or null if there is none."""
    passages_df = outlines_df.selectExpr(
        "message", "stack(2, 0, written, 1, quoted) AS (level, passage)"
    )
    return _find_quote_sources(passages_df.filter("passage IS NOT NULL")).select(
        "message", "parent"
    )


def _match_partial_quotes(
    quoting_df: DataFrame, outlines_df: DataFrame, min_share: float
) -> DataFrame:
    """Match each quoting `message` to a `parent` by sentence overlap, dropping unmatched ones."""
    parsed_df = quoting_df.withColumn("text", _normalize_quotes(col("text")))
    quoted_df = materialize(_split_sentences(parsed_df).filter("level > 0"))
    quoted_hashes_df = prepare_lookup_table(quoted_df.select("passage").distinct())
    sources_df = materialize(
        _split_sentences(outlines_df).join(quoted_hashes_df, "passage", "semi")
    )
    weights_df = _find_quote_sources(quoted_df.unionByName(sources_df)).groupBy(
        "message", "level", "parent"
    )
    weights_df = weights_df.agg(F.sum("weight").alias("weight"))
    # Each window partition holds one message's quote sources, so message length bounds its size.
    level_window = Window.partitionBy("message").orderBy("level").rangeBetween(0, 0)
    matched_weight = F.sum(when(isnotnull("parent"), col("weight"))).over(level_window)
    shares_df = weights_df.withColumn(
        "share", matched_weight / F.sum("weight").over(level_window)
    )
    candidates_df = shares_df.filter(f"parent IS NOT NULL AND share >= {min_share}")
    best_parent = expr("max(struct(-level, weight, parent)).parent AS parent")
    return candidates_df.groupBy("message").agg(best_parent)


def _resolve_thread_positions(replies_df: DataFrame) -> DataFrame:
    """Find the root message (`head`) and `turn` of each message that continues a conversation.

    Pointer jumping doubles the distance covered per iteration, so 1,000 turns take ten iterations.
    Messages already resolved to their root are not materialized again.
    """
    first_replies_df = replies_df.groupBy("parent").agg(
        F.min("message").alias("message")
    )
    positions_df = materialize(
        first_replies_df.selectExpr("message", "parent head", "1L turn", "true open")
    )
    resolved_dfs = []
    while not positions_df.filter("open").isEmpty():
        ancestors_df = reduce(DataFrame.union, resolved_dfs, positions_df).toDF(
            "head", "next", "more", "go_on"
        )
        next_positions_df = (
            positions_df.filter("open")
            .join(ancestors_df, "head", "left")
            .selectExpr(
                "message",
                "coalesce(next, head) AS head",
                "turn + coalesce(more, 0) AS turn",
                "coalesce(go_on, false) AS open",
            )
        )
        resolved_dfs.append(positions_df.filter("NOT open"))
        positions_df = materialize(next_positions_df)
    return reduce(DataFrame.union, resolved_dfs, positions_df)


def link_messages(messages_df: DataFrame, min_share: float = MIN_SHARE) -> DataFrame:
    """Link messages into conversation threads based on the text they quote.

    The input needs `message_id`, `sent_at` (timestamp or integer), `role` and `text`. The output
    has `message_id`, `role`, `text` with quotes removed, `reply_to` (the parent's id),
    `conversation_id`, `conversation_key` and `turn`.

    A quoted line starts with one `>` per level. The parent is the message whose unquoted words
    exactly match the first quote level. Otherwise, it comes from the lowest level where at least
    `min_share` of the sentences, weighted by length, have a known source, so a reply to a missing
    message links to that message's parent. Ties go to the latest source.

    The earliest reply to a message continues its conversation. Every other reply starts a new
    conversation, identified by that reply's id, with `reply_to` marking the branch point.

    Null text is treated as empty. Messages with a null `sent_at` sort first and have no parent, and
    messages with the same `sent_at` are never linked to each other. Ids may be null or duplicated;
    rows identical in all four columns are deduplicated. Other columns are ignored, and empty input
    returns no rows.
    """
    sent_at = col("sent_at")
    if dict(messages_df.dtypes)["sent_at"].startswith("timestamp"):
        sent_at = unix_micros(sent_at.cast("timestamp"))
    content_hash = xxhash64("role", isnull("role"), "text").alias("content_hash")
    message_key = struct(
        sent_at.cast("long").alias("sent_at"), "message_id", content_hash
    )
    keyed_df = messages_df.select(message_key.alias("message"), "role", "text")
    outlines_df = materialize(_build_outlines(keyed_df))

    links_dir = create_scratch_folder(messages_df.sparkSession, "links")
    with scratch_scope():
        quotes_df = materialize(_match_full_quotes(outlines_df))
        replies_df, unmatched_df = quotes_df.filter(
            "parent IS NOT NULL"
        ), quotes_df.filter("parent IS NULL")
        if not unmatched_df.isEmpty():
            remaining_df = keyed_df.join(
                prepare_lookup_table(unmatched_df.select("message").distinct()),
                "message",
            )
            replies_df = replies_df.union(
                materialize(_match_partial_quotes(remaining_df, outlines_df, min_share))
            )
        # Deduplicate on the join key only, so the join can reuse the same shuffle.
        links_df = replies_df.dropDuplicates(["message"]).join(
            _resolve_thread_positions(replies_df), "message", "left"
        )
        links_df = write_and_reload(links_df, links_dir)
    unquoted_df = outlines_df.select(
        "message", "role", _strip_quotes(col("text")).alias("text")
    )
    return (
        unquoted_df.dropDuplicates(["message"])
        .join(links_df, "message", "left")
        .selectExpr(
            "message.message_id",
            "role",
            "text",
            "parent.message_id AS reply_to",
            "coalesce(head, message).message_id AS conversation_id",
            "xxhash64(coalesce(head, message)) AS conversation_key",
            "coalesce(turn, 0) AS turn",
        )
    )


def format_conversations(linked_df: DataFrame, max_turns: int = MAX_TURNS) -> DataFrame:
    """Group `link_messages` output by conversation into ordered `messages` and ChatML `text`.

    Conversations longer than `max_turns` are split across rows, numbered by `part`. In `text`, a
    null role defaults to `user`, and `<|` is escaped to prevent special token injection.
    """

    def render_message(message: Column) -> Column:
        turn = concat_ws("\n", coalesce(message.role, lit("user")), message.content)
        escaped = replace(turn, lit("<|"), lit("< |"))
        return format_string("<|im_start|>%s<|im_end|>\n", escaped)

    part = expr(f"turn div {max_turns} AS part")
    turns_sql = "sort_array(collect_list(struct(turn, struct(role, text AS content) AS message)))"
    grouped_df = linked_df.groupBy("conversation_id", "conversation_key", part).agg(
        min_by("reply_to", "turn").alias("reply_to"),
        expr(f"{turns_sql}.message AS messages"),
    )
    text = array_join(transform("messages", render_message), "")
    return grouped_df.drop("conversation_key").withColumn("text", text)
