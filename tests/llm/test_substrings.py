"""Substring deduplication matches a brute-force sliding-window implementation."""

from random import Random

import pytest

from fabpulse.llm.substrings import remove_duplicate_substrings
from tests.comparing import assert_rows_equal, get_physical_plan, collect_sorted_rows
from tests.llm.brute_force import split, remove_duplicate_spans
from tests.llm.builders import (
    COLLIDING_COLUMN_NAMES,
    documents,
    inject_task_failures,
    with_edge_case_rows,
    words,
)


def collect_dedup_results(deduped_df):
    rows = collect_sorted_rows(deduped_df, "doc_id", "n_words", "n_removed", "text")
    return [(*fields, b" ".join(split(text))) for *fields, text in rows]


@pytest.mark.parametrize("window", [20, 7, 1])
def test_matches_brute_force_across_span_lengths_and_offsets(
    spark, small_shards, window
):
    rng = Random(window)
    source, texts = words(rng, 70), []
    for _ in range(60):
        start = rng.randrange(45)
        length = window + rng.choice([-1, 0, 0, 1, 9])
        padding = [words(rng, rng.randrange(13)) for _ in range(2)]
        texts.append(
            " ".join([*padding[0], *source[start : start + length], *padding[1]])
        )
    texts += ["la " * 45, "tick tock " * 30, " ".join(rng.choices("01", k=3000))]
    rows = with_edge_case_rows(texts)
    deduped_df = remove_duplicate_substrings(
        inject_task_failures(documents(spark, rows)), window
    )
    assert_rows_equal(
        collect_dedup_results(deduped_df), remove_duplicate_spans(rows, window)
    )


def test_removes_maximal_spans_and_preserves_other_whitespace(spark):
    rows = [
        (1, " a b\tc d\n"),
        (2, "x\ny a b c d  z\tw"),
        (3, "  a b c e f b c d "),
        (4, "a b c a b c"),
        (5, None),
        (6, "A b c"),
    ]
    deduped_df = remove_duplicate_substrings(documents(spark, rows), window=3)
    assert [(row.text, row.removed) for row in sorted(deduped_df.collect())] == [
        (" a b\tc d\n", []),
        ("x\ny z\tw", [(2, 4)]),
        ("e f", [(0, 3), (5, 3)]),
        ("", [(0, 6)]),
        (None, []),
        ("A b c", []),
    ]
    passthrough_cols = [name for name in COLLIDING_COLUMN_NAMES if name != "n_words"]
    assert deduped_df.columns == [
        "doc_id",
        "text",
        *passthrough_cols,
        "n_words",
        "n_removed",
        "removed",
    ]
    assert set(collect_sorted_rows(deduped_df, *passthrough_cols)) == {
        tuple(passthrough_cols)
    }


def test_long_document_and_many_duplicates_do_not_shuffle_text(spark):
    rng = Random(0)
    long_doc = words(rng, 150_000)
    rows = [(0, " ".join(long_doc + long_doc[5:30]))]
    rows += [(n, " ".join([str(n), *long_doc[-25:]])) for n in range(1, 3000)]
    deduped_df = remove_duplicate_substrings(documents(spark, rows))
    assert collect_sorted_rows(deduped_df.groupBy("n_removed").count()) == [(25, 3000)]
    exchanges = [
        line
        for line in get_physical_plan(deduped_df).splitlines()
        if "Exchange" in line
    ]
    assert len(exchanges) == 4 and all("(recipient" in line for line in exchanges)


def test_empty_input(spark):
    assert remove_duplicate_substrings(documents(spark, [])).isEmpty()
