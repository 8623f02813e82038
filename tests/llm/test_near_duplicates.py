"""Near-duplicate clusters of documents and vectors match a brute-force all-pairs comparison."""

import math
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from fabpulse.llm.near_duplicates import NearDuplicateDetector
from fabpulse.llm.shingles import minhash_half_keys, shingle_sets
from fabpulse.llm.similar_vectors import PivotIndex
from tests.comparing import assert_rows_equal, collect_sorted_rows
from tests.llm.brute_force import (
    find_connected_components,
    group_by_shingle_similarity,
    min_non_null_id,
)
from tests.llm.builders import (
    documents,
    inject_task_failures,
    with_edge_case_rows,
    words,
)


def apply_random_edits(rng, original, num_edits):
    edited = list(original)
    for index in rng.sample(range(len(edited)), num_edits):
        edited[index] = f"edit{rng.randrange(3)}"
    return edited


@pytest.fixture(scope="module")
def corpus():
    """Build near duplicates around the threshold, a transitive chain, boilerplate and exact duplicates."""
    rng, texts = Random(0), []
    for cluster_size in (30, 12, 2, 2):
        original = words(rng, 90)
        texts += [
            apply_random_edits(rng, original, rng.randrange(5))
            for _ in range(cluster_size)
        ]
    chain_words = words(rng, 200)
    boilerplate = words(rng, 60)
    texts += [chain_words[start : start + 60] for start in range(0, 140, 5)]
    texts += [boilerplate + words(rng, rng.randrange(4, 30)) for _ in range(25)]
    base = words(rng, 14)
    texts += [base[:11], base[:13], base[1:], ["One"], ["É"], ["é"], ["one", "two"]]
    return with_edge_case_rows(
        [" ".join(text) for text in rng.sample(texts, len(texts))]
    )


@pytest.mark.parametrize("limits", [{}, {"crowd": 4, "block_shingles": 300}])
def test_document_clusters_match_brute_force(spark, small_shards, corpus, limits):
    result_df = NearDuplicateDetector(4, **limits).groups(
        inject_task_failures(documents(spark, corpus))
    )
    assert_rows_equal(
        result_df.drop("is_first"), group_by_shingle_similarity(corpus, 4)
    )


def test_drop_keeps_one_full_row_per_cluster(spark):
    long_doc = words(Random(1), 100_000)
    rows = [
        (7, " ".join(long_doc)),
        (8, " ".join(long_doc[500:]).upper()),
        (None, " ".join(long_doc)),
    ]
    rows += [(3, "twice"), (3, "twice"), (3, "other"), (4, None), (5, None), (6, "")]
    docs_df = documents(spark, rows)
    deduped_df = NearDuplicateDetector().drop(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert_rows_equal(deduped_df, documents(spark, [rows[0], *rows[4:]]))


def test_many_near_duplicates_and_boilerplate_avoid_all_pairs_comparison(
    spark, monkeypatch
):
    tile_counts = []
    original_compare = NearDuplicateDetector._compare
    monkeypatch.setattr(
        NearDuplicateDetector,
        "_compare",
        lambda self, tiles, sets: tile_counts.append(tiles.count())
        or original_compare(self, tiles, sets),
    )
    rng = Random(2)
    original, boilerplate = (" ".join(words(rng, 100)) for _ in range(2))
    rows = [(n, f"{original} {n}") for n in range(1000)]
    rows += [(n, " ".join([boilerplate, *words(rng, 40)])) for n in range(1000, 2000)]
    result_df = NearDuplicateDetector(crowd=8, block_shingles=1000).groups(
        documents(spark, rows)
    )
    assert collect_sorted_rows(result_df, "doc_id", "component_id") == [
        (n, n * (n >= 1000)) for n in range(2000)
    ]
    assert tile_counts[0] < 200


def test_large_bucket_near_threshold_has_no_false_negatives(spark):
    rng = Random(3)
    original = words(rng, 100)
    texts = [
        apply_random_edits(rng, original, 3)[rng.randrange(4) :] for _ in range(600)
    ]
    rows = list(enumerate(map(" ".join, texts)))
    expected = group_by_shingle_similarity(rows, 4)
    assert 50 < len({component for *_, component in expected}) < 550
    result_df = NearDuplicateDetector(4, crowd=2).groups(documents(spark, rows))
    assert_rows_equal(result_df.drop("is_first"), expected)


def test_half_key_collision_rate_at_threshold_matches_theory():
    texts = [
        " ".join(f"{pair}-{n}" for n in range(start, start + 45))
        for pair in range(2000)
        for start in (0, 5)
    ]
    keys = minhash_half_keys(*shingle_sets(pa.array(texts), 1), keys=32, minhashes=3)
    collisions = keys[::2] == keys[1::2]
    assert collisions.mean() == pytest.approx(0.8**3, abs=0.01)
    assert (collisions[:, :16].any(axis=1) & collisions[:, 16:].any(axis=1)).all()


def make_vectors_df(spark, rows):
    df = spark.createDataFrame(
        rows, "vec_id long, embedding array<double>"
    ).repartition(2)
    return df.selectExpr("*", "1 AS digest", "2 AS node", "3 AS copies", "4 AS n_links")


def to_unit_vector(vector):
    if (
        not vector
        or None in vector
        or not all(map(math.isfinite, vector))
        or not any(vector)
    ):
        return None
    return np.array(vector) / math.hypot(*vector)


def make_vector_with_cosine(rng, unit_vector, cosine):
    orthogonal = rng.randn(len(unit_vector))
    orthogonal -= unit_vector * (orthogonal @ unit_vector)
    return cosine * unit_vector + math.sqrt(
        1 - cosine**2
    ) * orthogonal / np.linalg.norm(orthogonal)


@pytest.mark.parametrize("block_vectors", [1024, 40])
def test_vector_clusters_match_brute_force(spark, block_vectors):
    rng = np.random.RandomState(0)
    vectors = [to_unit_vector(list(vector)) for vector in rng.randn(900, 48)]
    vectors += [
        make_vector_with_cosine(rng, vectors[n], [0.9501, 0.9499, 0.97][n % 3])
        for n in range(300)
    ]
    vectors += [make_vector_with_cosine(rng, vectors[400], 0.975) for _ in range(150)]
    for _ in range(20):
        vectors.append(make_vector_with_cosine(rng, vectors[-1], 0.96))
    embeddings = [(vector * rng.uniform(0.1, 9)).tolist() for vector in vectors]
    embeddings += [
        embeddings[0],
        embeddings[0],
        (vectors[1] * 1e300).tolist(),
        (vectors[1] * 1e-300).tolist(),
    ]
    embeddings += [
        None,
        [],
        [0.0] * 48,
        [1.0, None],
        [1.0, math.nan],
        [math.inf],
        [2.0, 1.0],
    ] * 2
    embeddings += [[2.0, 1.1], [2.0, 1.0, 0.0]]
    rows = [(5000 - n, embedding) for n, embedding in enumerate(embeddings)]
    rows += [rows[2], (None, embeddings[5])]

    normalized = [to_unit_vector(embedding) for _, embedding in rows]
    edges = []
    for dim in (2, 48):
        indices = [
            n
            for n, vector in enumerate(normalized)
            if vector is not None and len(vector) == dim
        ]
        matrix = np.array([normalized[n] for n in indices])
        edges += [
            (indices[a], indices[b])
            for a, b in np.argwhere(np.triu(matrix @ matrix.T >= 0.95, 1))
        ]
    components = find_connected_components(range(len(rows)), edges)
    degrees = np.bincount(np.ravel(edges))
    assert_rows_equal(
        PivotIndex(block_vectors=block_vectors).groups(make_vectors_df(spark, rows)),
        [
            (
                vec_id,
                degrees[n],
                min_non_null_id(rows[member][0] for member in components[n]),
            )
            for n, (vec_id, _) in enumerate(rows)
        ],
    )


def test_all_near_duplicate_vectors_form_one_cluster(spark):
    rows = [(n, [1.0, 2.0, n / 1e4]) for n in range(300)]
    result_df = PivotIndex(block_vectors=64).groups(make_vectors_df(spark, rows))
    assert_rows_equal(result_df, [(n, 299, 0) for n in range(300)])


def test_empty_input(spark):
    assert NearDuplicateDetector().groups(documents(spark, [])).isEmpty()
    assert PivotIndex().groups(make_vectors_df(spark, [])).isEmpty()
