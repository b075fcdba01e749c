"""Removing lines that repeat an earlier line, exactly or but for a few edited characters.

Two lines are close if they become equal once each loses its `surplus`, the characters that have no
counterpart in the other, and both lose the same replaced positions. So these deletion variants are
hashed and joined, each with the earliest line that has it. No pairs within a group are formed.

A variant per character of the corpus would be many times its size. Variants are therefore made
only where they can have a partner: in a few short stretches of a line, the core, outside of which
the line agrees with some other line. The cores are found by hashing ever smaller gaps, and no match
is lost on the way. All of this is done with built-in functions.
"""

import json
from collections.abc import Iterator
from functools import reduce
from itertools import combinations, combinations_with_replacement, pairwise, product
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_set,
    expr,
    from_json,
    get,
    inline,
    length,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from cardlake.llm.documents import (
    join_document_results,
    document_key,
    unused_column_name,
)
from cardlake.llm.spans import bind
from cardlake.operators.joins import prepare_lookup_table
from cardlake.sources.scratch import (
    materialize,
    create_scratch_folder,
    scratch_scope,
    write_and_reload,
)

# For one edit. With more, the choices multiply, so there are fewer parts and shorter cores.
_NUM_PARTS = 16
_CORE_LENGTH = 32

# What stands between the stretches of a core, in SQL. No line holds it, and no variant lacks it.
_SEPARATOR_SQL = "chr(10)"


def _split_lines() -> Column:
    return split("text", "\n")


def _segment_hash_exprs(max_edits: int) -> Iterator[tuple[int, str]]:
    """Each surplus that a `line` may have, with the SQL for the hashes of its segments.

    There is one segment more than there are edits, so two close lines share one. It is shifted by
    as much of the surplus as stands before it.
    """
    count = max_edits + 1
    for surplus, segment in product(range(count), repeat=2):
        common = f"bigint(size - {surplus})"
        start, end = (
            f"int({common} * {cut} div {count})" for cut in (segment, segment + 1)
        )
        for shift in {0: [0], max_edits: [surplus]}.get(segment, range(surplus + 1)):
            text = f"substr(line, {start} + {shift + 1}, {end} - {start})"
            yield surplus, f"xxhash64({common}, {segment}, {text})"


def _hash_lines(docs: DataFrame, max_edits: int) -> DataFrame:
    """Every line that is not blank: its `place`, a 128-bit digest and the hashes of `segments`."""
    lines = (
        docs.select(document_key().alias("document"), "text")
        .select("document", posexplode(_split_lines()).alias("line_no", "line"))
        .filter(col("line").rlike(r"\S"))
        .withColumn("size", length("line"))
    )
    return lines.selectExpr(
        "struct(document, line_no) AS place",
        "xxhash64(line) AS digest_a",
        "xxhash64(size, line) AS digest_b",
        f"array({', '.join(sql for _, sql in _segment_hash_exprs(max_edits))}) AS segments",
    )


def _filter_candidate_groups(rows: DataFrame, max_edits: int) -> DataFrame:
    """The `rows` whose `context` may hold two close lines, which differ in each of the `marks`."""
    marks = [xxhash64("place"), *(get("marks", number) for number in range(max_edits))]
    differing = (coalesce(F.min(mark) != F.max(mark), lit(True)) for mark in marks)
    shared = reduce(and_, differing, 2 * F.min("surplus") <= max_edits)
    contexts = rows.groupBy("context").agg(shared.alias("shared")).filter("shared")
    return rows.drop("marks").join(
        prepare_lookup_table(contexts.select("context")), "context", "semi"
    )


def _find_candidate_lines(
    docs: DataFrame, distinct_lines: DataFrame, max_edits: int
) -> DataFrame:
    """The lines that share a segment with another; at first, the whole line is the `core`."""
    surplus = lit([surplus for surplus, _ in _segment_hash_exprs(max_edits)])[
        col("number")
    ]
    segments = distinct_lines.selectExpr(
        "place",
        "array(bigint(NULL)) AS marks",
        "posexplode(segments) AS (number, context)",
    )
    roles = _filter_candidate_groups(segments.withColumn("surplus", surplus), max_edits)
    wanted = roles.groupBy("place.document").agg(
        collect_set(struct("place.line_no", "surplus")).alias("roles")
    )
    found = join_document_results(
        docs.select("doc_id", "text"), prepare_lookup_table(wanted), "wanted", "inner"
    )

    def with_text(lines: Column) -> Column:
        return transform(
            "wanted.roles", lambda role: role.withField("core", lines[role.line_no])
        )

    return found.select(
        "wanted.document", inline(bind(_split_lines(), with_text))
    ).selectExpr(
        "unhex(md5(string(length(core) - surplus))) AS context",
        "struct(document, line_no) AS place",
        "surplus",
        "core",
    )


def _edit_layouts(parts: int, max_edits: int, surplus: int) -> Iterator[dict]:
    """Each choice of edited `parts`: the `cuts` around its stretches, and the surplus between them.

    Neighbouring parts are one stretch. Empty ones at the end bring their number up to `max_edits`.
    """
    for count in range(1, max_edits + 1):
        for chosen in combinations(range(parts), count):
            cuts = sorted(set(chosen) ^ {part + 1 for part in chosen})
            unused = max_edits - len(cuts) // 2
            for shifts in combinations_with_replacement(
                range(surplus + 1), len(cuts) // 2 - 1
            ):
                yield {
                    "cuts": cuts + [parts, parts] * unused,
                    "shifts": [0, *shifts] + [surplus] * (unused + 1),
                }


def _narrow_cores_once(cores: DataFrame, max_edits: int) -> DataFrame:
    """Each choice of parts of a core as a new core, whose `context` is a digest of all the rest."""
    parts = max(_NUM_PARTS // max_edits, 2 * max_edits)
    edits = range(max_edits)
    layouts = [
        list(_edit_layouts(parts, max_edits, surplus))
        for surplus in range(max_edits + 1)
    ]
    schema = "array<array<struct<cuts: array<int>, shifts: array<int>>>>"
    choices = inline(from_json(lit(json.dumps(layouts)), schema)[col("surplus")])

    cuts = [f"cuts[{number}]" for number in range(2 * max_edits)]
    at = (
        f"(int({cut} * size div {parts}) + shifts[{n // 2}])"
        for n, cut in enumerate(cuts, 1)
    )
    bounds = pairwise(["0", *at, "int(size + surplus)"])
    pieces = [f"substr(core, {start} + 1, {end} - {start})" for start, end in bounds]
    rest, edited = pieces[0::2], pieces[1::2]
    # Counting the old seams in each stretch keeps them from being taken for the new ones.
    old_seams = [f"regexp_count({piece}, {_SEPARATOR_SQL})" for piece in edited[:-1]]
    context = ", ".join(["hex(context)", *cuts, *old_seams, *rest])
    marks = (f"if({cuts[2 * n]} < {parts}, xxhash64({edited[n]}), NULL)" for n in edits)
    sized = cores.selectExpr("*", "bigint(length(core) - surplus) AS size")
    return sized.select("*", choices).selectExpr(
        f"unhex(md5(concat_ws(':', {context}))) AS context",
        "place",
        "surplus",
        f"concat_ws({_SEPARATOR_SQL}, {', '.join(edited)}) AS core",
        f"array({', '.join(marks)}) AS marks",
    )


def _narrow_cores(cores: DataFrame, max_edits: int) -> DataFrame:
    """Narrow the cores down until all are short; each pass shortens them by a constant factor."""
    is_long = length("core") - col("surplus") > max(
        _CORE_LENGTH // max_edits, 4 * max_edits
    )
    levels = [materialize(cores)]
    while not (long_cores := levels[-1].filter(is_long)).isEmpty():
        levels.append(
            materialize(
                _filter_candidate_groups(
                    _narrow_cores_once(long_cores, max_edits), max_edits
                )
            )
        )
    return reduce(DataFrame.unionByName, levels).filter(~is_long)


def _deletion_variants(cores: DataFrame, max_edits: int) -> DataFrame:
    """Every `variant` of a core: first it loses its surplus, then any `replaced` characters.

    Both are deleted from left to right. A `gap` at the very end deletes nothing.
    """
    variants = cores.selectExpr("*", "core AS variant", "0 AS gap", "0L AS replaced")
    for edit in range(max_edits):
        gaps = f"explode(sequence(if(surplus = {edit}, 0, gap), length(variant)))"
        deleted = "substr(variant, gap + 1, 1)"
        is_surplus = f"{edit} < surplus"
        variants = (
            variants.withColumn("gap", expr(gaps))
            .filter(
                f"{deleted} != {_SEPARATOR_SQL} AND NOT ({is_surplus} AND {deleted} = '')"
            )
            .selectExpr(
                *cores.columns,
                "left(variant, gap) || substr(variant, gap + 2) AS variant",
                "gap",
                f"if({is_surplus} OR {deleted} = '', replaced, xxhash64(replaced, gap)) replaced",
            )
        )
    return variants


def _find_near_duplicate_positions(cores: DataFrame, max_edits: int) -> DataFrame:
    """The places of the lines that are at most `max_edits` away from an earlier line.

    A key also names a surplus, and a variant asks only for those that it has edits left for. So all
    lines under a key are close enough, and the earliest can stand for them.
    """
    variants = _deletion_variants(cores, max_edits)
    affordable = f"explode(sequence(0, {max_edits} - length(core) + length(variant)))"
    keyed = ("context", "xxhash64(variant, replaced, surplus) AS key", "place", "core")
    earliest = (
        variants.selectExpr(*keyed)
        .groupBy("context", "key")
        .agg(F.min(struct("place", "core")).alias("partner"))
    )
    probes = variants.withColumn("surplus", expr(affordable)).selectExpr(*keyed)
    matches = probes.join(materialize(earliest), ["context", "key"]).filter(
        "partner.place < place"
    )
    return matches.filter(f"levenshtein(core, partner.core) <= {max_edits}").select(
        "place"
    )


def repeated_lines(docs: DataFrame, max_edits: int = 1) -> DataFrame:
    """Per `document` key, the sorted `line_numbers`, from 0, of the lines that repeat."""
    if max_edits < 0:
        raise ValueError("max_edits must not be negative")
    digest = ["digest_a", "digest_b"]
    folder = create_scratch_folder(docs.sparkSession, "lines")
    with scratch_scope():
        lines = materialize(_hash_lines(docs, max_edits))
        firsts = lines.groupBy(*digest).agg(
            F.min("place").alias("place"),
            any_value("segments").alias("segments"),
            F.count("*").alias("copies"),
        )
        firsts = materialize(firsts)
        copied = firsts.filter("copies > 1").select(
            *digest, col("place").alias("first")
        )
        repeats = (
            lines.join(prepare_lookup_table(copied), digest)
            .filter("place > first")
            .select("place")
        )
        if max_edits:
            cores = _narrow_cores(
                _find_candidate_lines(docs, firsts, max_edits), max_edits
            )
            repeats = repeats.union(_find_near_duplicate_positions(cores, max_edits))
        numbers = sort_array(collect_set("place.line_no")).alias("line_numbers")
        return write_and_reload(repeats.groupBy("place.document").agg(numbers), folder)


def remove_repeated_lines(docs: DataFrame, max_edits: int = 1) -> DataFrame:
    """Take out of `text` each line within `max_edits` of an earlier line of the corpus.

    An edit inserts, deletes or replaces one code point. Lines end at a line feed, may be of any
    length and are ordered by `doc_id`, null first, and then by position. The earlier line counts
    even if it is removed itself. Blank lines always stay. `removed_lines` lists the numbers, from
    0, of the lines that went. Each further edit multiplies the work, most of all for lines that
    repeat one short pattern, in which an edit fits anywhere.

    Every row is returned: a null text stays null, and one that loses all its lines is empty. Rows
    equal in id and text are one document and all get its result. Different texts under one id are
    ordered by their hashes. No documents give no rows.
    Other columns are kept, whatever their names, unless a result column replaces them.
    """
    name = unused_column_name(docs)
    removed = col(name).line_numbers

    def remaining(lines: Column) -> Column:
        kept = array_except(sequence(lit(0), size(lines) - 1), removed)
        return array_join(transform(kept, lambda line_no: lines[line_no]), "\n")

    results = {
        "text": when(removed.isNull(), col("text")).otherwise(
            bind(_split_lines(), remaining)
        ),
        "removed_lines": coalesce(removed, array()),
    }
    marked = join_document_results(
        docs, prepare_lookup_table(repeated_lines(docs, max_edits)), name
    )
    return marked.withColumns(results).drop(name)
