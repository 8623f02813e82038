"""Tests that fingerprints give unbiased Jaccard similarity estimates using native Spark functions."""

import re
from random import Random

import numpy as np
import pytest

from fabpulse.llm.fingerprints import Fingerprinter
from fabpulse.schemas import LONG, STRING, schema
from tests.builders import make_df
from tests.comparing import get_physical_plan, collect_sorted_rows
from tests.llm.builders import EDGE_CASE_TEXTS, words


def compute_similarities(spark, pairs, fingerprinter=Fingerprinter()):
    rows = [(i, *pair) for i, pair in enumerate(pairs)]
    pairs_df = make_df(spark, rows, schema(n=LONG, a=STRING, b=STRING))
    result_df = pairs_df.select(
        "n", fingerprinter.likeness(*map(fingerprinter.fingerprint, "ab")).alias("x")
    )
    return np.array([similarity for _, similarity in collect_sorted_rows(result_df)])


def make_overlapping_texts(pair_id, size, common):
    """Build two texts with ``size`` five-word shingles each, ``common`` of which are shared."""
    tokens = [f"{pair_id}-{i}" for i in range(2 * size - common + 4)]
    return " ".join(tokens[: size + 4]), " ".join(tokens[size - common :])


@pytest.mark.parametrize("bits", [1, 4])
@pytest.mark.parametrize(("size", "common"), [(3, 2), (40, 10), (900, 800)])
def test_estimates_are_unbiased_with_few_and_many_empty_bins(spark, bits, size, common):
    pairs = [make_overlapping_texts(pair_id, size, common) for pair_id in range(60)]
    similarities = compute_similarities(spark, pairs, Fingerprinter(bits=bits))
    assert similarities.mean() == pytest.approx(common / (2 * size - common), abs=0.025)
    assert similarities.std() < (0.08 if bits == 1 else 0.045)


def test_similarity_is_one_for_equal_sets_and_near_zero_for_disjoint_sets(spark):
    equal_pairs = [(text, text) for text in EDGE_CASE_TEXTS]
    equal_pairs += [(None, " \n"), ("a b\tc", " a\nb c "), ("la " * 6, "la " * 60)]
    assert (compute_similarities(spark, equal_pairs) == 1).all()
    disjoint_pairs = [(f"word{i}", f"other{i}") for i in range(60)] + [
        ("", "a"),
        ("a b", "b a"),
    ]
    assert all(
        0 <= similarity < 0.08
        for similarity in compute_similarities(spark, disjoint_pairs)
    )


def test_long_text_is_not_truncated(spark):
    prefix, *suffixes = (" ".join(words(Random(seed), 40_000)) for seed in range(3))
    [similarity] = compute_similarities(
        spark, [[f"{prefix} {suffix}" for suffix in suffixes]]
    )
    assert similarity == pytest.approx(1 / 3, abs=0.1)


def test_similarity_matches_hand_computed_values(spark):
    pairs = [("0" * 16, "0" * 12 + "679B"), ("F" * 16, "0" * 16), (None, "0" * 16)]
    pairs_df = make_df(spark, pairs, schema(a=STRING, b=STRING))
    result_df = pairs_df.select(
        Fingerprinter(bins=32, bits=2).likeness("a", "b").alias("x")
    )
    assert collect_sorted_rows(result_df) == [
        (None,),
        (0.0,),
        ((24 / 32 - 1 / 4) / (3 / 4),),
    ]


def test_fingerprints_are_packed_without_python_udfs_or_shuffles(spark):
    texts_df = spark.range(2).selectExpr(
        "cast(id AS string) AS text", "id AS x", "id AS bound"
    )
    result_df = texts_df.select(Fingerprinter().fingerprint("text").alias("print"))
    assert all(
        re.fullmatch("[0-9A-F]{256}", value)
        for (value,) in collect_sorted_rows(result_df)
    )
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(result_df))
    assert len(compute_similarities(spark, [])) == 0
