"""Test line deduplication against a brute-force comparison of each line with all earlier lines."""

from collections import Counter
from os.path import commonprefix
from random import Random

import pytest

from cardlake.llm.line_dedup import remove_repeated_lines
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    create_documents_df,
    numbered,
    get_query_plan,
)


def is_within_edit_distance(max_edits: int, a: str, b: str) -> bool:
    if not max_edits or abs(len(a) - len(b)) > max_edits:
        return a == b
    prefix_len = len(commonprefix([a, b]))
    skips = [(1, 1), (0, 1), (1, 0)]
    return any(
        is_within_edit_distance(
            max_edits - 1, a[prefix_len + skip_a :], b[prefix_len + skip_b :]
        )
        for skip_a, skip_b in skips
    )


def brute_force_line_dedup(texts: list[str], max_edits: int) -> list[str]:
    seen, results = [], []
    for text in texts:
        retained_lines = []
        for line in text.split("\n"):
            if not line.strip() or not any(
                is_within_edit_distance(max_edits, line, seen_line)
                for seen_line in seen
            ):
                retained_lines.append(line)
            seen += [line] * bool(line.strip())
        results.append("\n".join(retained_lines))
    return results


def run_line_dedup(spark, texts: list[str], max_edits: int = 1) -> list[str]:
    rows = (
        remove_repeated_lines(numbered(spark, texts), max_edits)
        .sort("doc_id")
        .collect()
    )
    return [row.text for row in rows]


@pytest.mark.parametrize("max_edits", [0, 1, 2])
def test_matches_brute_force_on_randomly_edited_lines(spark, max_edits):
    rng, alphabet = Random(5), "ab é\U0001f642"
    lines = [
        "".join(rng.choices(alphabet, k=size))
        for size in (1, 2, 5, 31, 33, 64, 520, 900)
    ]
    for _ in range(600):
        line = rng.choice(lines)
        for _ in range(rng.randrange(4)):
            pos = rng.choice([0, len(line), len(line) // 2, rng.randint(0, len(line))])
            line = (
                line[:pos]
                + rng.choice(["", *alphabet])
                + line[pos + rng.randrange(2) :]
            )
        lines.append(line)
    rng.shuffle(lines)
    texts = ["\n".join(lines[start : start + 7]) for start in range(0, len(lines), 7)]
    assert run_line_dedup(spark, texts, max_edits) == brute_force_line_dedup(
        texts, max_edits
    )


def test_detects_single_edit_at_every_position_and_in_very_long_line(spark):
    rng, texts = Random(6), []
    for pos in range(71):
        for inserted, n_deleted in (("#", 0), ("#", 1), ("", 1)):
            line = "".join(rng.choices("abcdefgh", k=70))
            texts += [line, line[:pos] + inserted + line[pos + n_deleted :]]
    texts += [LONG_TEXT, LONG_TEXT[:200_001] + LONG_TEXT[200_002:]]
    twice_edited = LONG_TEXT[:-9] + "##" + LONG_TEXT[-9:]
    expected = [text * (i % 2 == 0) for i, text in enumerate(texts)]
    assert run_line_dedup(spark, [*texts, twice_edited]) == [*expected, twice_edited]


@pytest.mark.parametrize("max_edits", [2, 3])
def test_matches_brute_force_near_larger_edit_distance_thresholds(spark, max_edits):
    rng, texts = Random(7), []
    for _ in range(150):
        line = "".join(rng.choices("abcé", k=rng.choice([9, 17, 30, 55])))
        texts.append(line)
        for _ in range(max_edits + rng.randrange(2)):
            pos = rng.randint(0, len(line))
            inserted, n_deleted = rng.choice([("a", 0), ("#", 0), ("#", 1), ("", 1)])
            line = line[:pos] + inserted + line[pos + n_deleted :]
        texts.append(line)
    expected = brute_force_line_dedup(texts, max_edits)
    assert 50 < expected.count("") < 140
    assert run_line_dedup(spark, texts, max_edits) == expected


def test_handles_edge_case_rows(spark, capsys):
    rows = [*EDGE_CASE_ROWS[:-2], (10, "no id\n\nown\nown"), (11, "One!")]
    result_df = remove_repeated_lines(create_documents_df(spark, rows))
    actual = result_df.collect()
    assert Counter(row[:2] for row in actual) == Counter(
        [*EDGE_CASE_ROWS[:-2], (10, "\nown"), (11, "")]
    )
    removed_lines_by_doc = {
        row.doc_id: row.removed_lines for row in actual if row.removed_lines
    }
    assert removed_lines_by_doc == {10: [0, 3], 11: [0]}
    assert_extra_columns_preserved(actual)
    assert "Python" not in get_query_plan(result_df, capsys)


def test_handles_empty_input_and_rejects_negative_max_edits(spark):
    assert run_line_dedup(spark, []) == []
    with pytest.raises(ValueError):
        run_line_dedup(spark, [], max_edits=-1)
