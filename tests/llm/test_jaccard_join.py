"""Tests that near-duplicate groups match a brute-force all-pairs comparison."""

from __future__ import annotations

import math
import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from scholarweave.llm import jaccard_join, parcels, prefixes, queries, verification
from scholarweave.llm.jaccard_join import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from scholarweave.llm.queries_sql import NEAR_DUPLICATES
from tests.comparing import assert_same_table, sorted_column, sorted_rows
from tests.llm import brute_force, corpora


def _make_near_duplicates(seed: int) -> dict[int, str | None]:
    """Generate star- and chain-shaped clusters with similarities above and below any threshold."""
    rng = random.Random(seed)
    texts = corpora.EDGE_CASE_TEXTS * 2
    for size in [6, 9, 14, 25, 60, 60, 150, 400]:
        base = variant = corpora.random_text(rng, size)
        for _ in range(12):
            variant = corpora.apply_random_edits(rng, variant, 1 + size // 50) or base
            texts += [
                corpora.apply_random_edits(
                    rng, base, rng.randrange(2 + size // 15)
                ).upper(),
                variant,
            ]
            texts.append(" ".join(base.split()[rng.randrange(size // 2) :]))
    texts += [
        corpora.random_text(rng, rng.randrange(4, 30), vocabulary=2) for _ in range(60)
    ]
    return dict(zip(rng.sample(range(-500, 500), len(texts)), texts, strict=True))


@pytest.mark.parametrize(
    ("seed", "width", "threshold"), [(1, 5, "0.75"), (2, 2, "0.4")]
)
def test_groups_match_brute_force(spark, seed, width, threshold):
    texts = _make_near_duplicates(seed)
    actual = find_near_duplicate_groups(
        corpora.table(spark, texts.items()), width, float(threshold)
    )
    assert sorted_rows(actual) == brute_force.duplicate_groups(
        texts, width, Fraction(threshold)
    )


def test_groups_match_brute_force_when_hot_keys_are_split(
    spark, tight_limits, monkeypatch
):
    monkeypatch.setattr(jaccard_join, "HOLDERS_PER_SLICE", 5)
    monkeypatch.setattr(jaccard_join, "FIRST_SAMPLE", 2)
    monkeypatch.setattr(parcels, "RECORDS_PER_BUCKET", 100)
    monkeypatch.setattr(parcels, "FAN_OUT", 6)
    texts = _make_near_duplicates(3)
    actual = find_near_duplicate_groups(corpora.table(spark, texts.items()))
    assert sorted_rows(actual) == brute_force.duplicate_groups(texts)


def test_finds_all_similar_pairs_between_equivalence_classes(spark):
    texts = _make_near_duplicates(4)
    canonical_ids = {}
    sets = {
        doc_id: frozenset(brute_force.shingles(texts[doc_id]))
        for doc_id in sorted(texts)
    }
    members = [
        (id_, len(s), canonical_ids.setdefault(s or id_, id_))
        for id_, s in sets.items()
    ]
    expected = [
        (left, right, round(overlap / len(sets[left] | sets[right]), 6))
        for left, right in combinations(canonical_ids.values(), 2)
        if 4 * (overlap := len(sets[left] & sets[right]))
        >= 3 * len(sets[left] | sets[right])
        > 0
    ]
    classes, pairs = jaccard_join.find_similar_pairs(
        corpora.table(spark, texts.items())
    )
    assert sorted_rows(classes) == members
    assert sorted_rows(pairs) == expected


def test_prefixes_of_similar_sets_meet_overlap_required_by_larger_set():
    rng = np.random.default_rng(0)
    scheme = prefixes.PrefixScheme(Fraction(3, 4), rng.integers(0, 12, 2**22, np.uint8))
    min_overlaps = set()
    for size in rng.integers(1, 80, 2_000).tolist():
        union = rng.integers(0, 2**64, size, np.uint64)
        overlap = math.ceil(0.75 * size)
        split = rng.integers(overlap, size + 1)
        sets = np.sort(union[:split]), np.sort(np.delete(union, slice(overlap, split)))
        (small_prefix, _), (large_prefix, min_overlap) = map(
            scheme.prefix, sorted(sets, key=len)
        )
        assert len(np.intersect1d(small_prefix, large_prefix)) >= min_overlap
        min_overlaps.add(min_overlap)
    assert min_overlaps == set(range(1, prefixes.MAX_MATCHES + 1))


def test_similarity_threshold_is_inclusive(spark):
    words = corpora.random_text(random.Random(5), 40_004, vocabulary=10**9).split()
    texts = {
        1: " ".join(words),
        2: " ".join(words[:30_004]),
        3: " ".join(words[-30_003:]),
    }
    actual = find_near_duplicate_groups(corpora.table(spark, texts.items()))
    assert sorted_rows(actual) == [(1, 40_000, 1), (2, 30_000, 1), (3, 29_999, 3)]


@pytest.fixture
def verified(monkeypatch):
    """Record how many candidates the join verifies in each merge step."""
    counts = []
    merge = jaccard_join._JaccardJoin._merge

    def merge_spy(join, components, candidates, texts):
        counts.append(candidates.count())
        return merge(join, components, candidates, texts)

    monkeypatch.setattr(jaccard_join._JaccardJoin, "_merge", merge_spy)
    return counts


def test_large_group_avoids_all_pairs_comparison(spark, verified):
    rng = random.Random(6)
    base = corpora.random_text(rng, 200)
    texts = [corpora.apply_random_edits(rng, base, 2) for _ in range(3_000)]
    actual = find_near_duplicate_groups(corpora.table(spark, enumerate(texts)))
    assert set(sorted_column(actual, "component_id")) == {0}
    assert sum(verified) <= 2 * len(texts)


def test_chained_group_avoids_all_pairs_comparison(spark, verified):
    """Two variants match only if they change the same word or adjacent words."""
    words = corpora.random_text(random.Random(8), 48).split()
    texts = [
        " ".join([*words[: 4 + n % 40], f"x{n}", *words[5 + n % 40 :]])
        for n in range(2_000)
    ]
    actual = find_near_duplicate_groups(corpora.table(spark, enumerate(texts)))
    assert set(sorted_column(actual, "component_id")) == {0}
    assert sum(verified) <= 100 * len(texts)


def test_templated_document_pairs_are_verified_once_in_tiles(spark, monkeypatch):
    rng = random.Random(9)
    verified_pairs = []
    shuffled_counts = []
    words = corpora.random_text(rng, 300).split()
    texts = {
        doc_id: " ".join(
            w if i % 10 else w + rng.choice("ab") for i, w in enumerate(words)
        )
        for doc_id in range(250)
    }
    verify = verification.verify
    in_tiles = verification.in_tiles
    monkeypatch.setattr(verification, "BAND_BYTES", 2**19)

    def in_tiles_spy(*args):
        pairs, required_docs = in_tiles(*args)
        shuffled_counts.append(required_docs.count())
        return pairs, required_docs

    def verify_spy(*args):
        result = verify(*args)
        verified_pairs.extend(tuple(members) for (members,) in result[0].collect())
        return result

    monkeypatch.setattr(verification, "in_tiles", in_tiles_spy)
    monkeypatch.setattr(jaccard_join, "verify", verify_spy)
    actual = find_near_duplicate_groups(corpora.table(spark, texts.items()))
    assert sorted_rows(actual) == brute_force.duplicate_groups(texts)
    assert (
        len(set(verified_pairs)) == len(verified_pairs) > 5 * sum(shuffled_counts) > 0
    )


def test_filtering_on_last_required_match_equals_counting_all_matches(spark):
    rng = random.Random(10)
    docs = [(rng.randint(30, 45), doc_id, rng.randint(1, 5)) for doc_id in range(80)]
    shingle_order = rng.sample(range(-50, 50), 24)
    # Prefixes omit shingles unique to one document, which leaves gaps in the positions.
    doc_prefixes = [
        {
            shingle_order[rank]: pos
            for pos, rank in rng.sample(list(enumerate(ranks)), 12)
        }
        for ranks in (sorted(rng.sample(range(24), 15)) for _ in docs)
    ]

    def has_required_overlap(left: int, right: int) -> bool:
        min_overlap = max(docs[left], docs[right])[2]
        total_size = docs[left][0] + docs[right][0]
        left_shingles, right_shingles = (
            {
                shingle
                for shingle, pos in doc_prefixes[side].items()
                if 7 * (docs[side][0] - max(pos - min_overlap + 1, 0)) >= 3 * total_size
            }
            for side in (left, right)
        )
        return len(left_shingles & right_shingles) >= min_overlap

    pairs = [(left, right) for right in range(80) for left in range(right)]
    postings = [
        (*doc, *entry) for doc in docs for entry in doc_prefixes[doc[1]].items()
    ]
    schema = "size int, id long, demand tinyint, shingle long, place int"
    actual = jaccard_join._JaccardJoin(
        corpora.table(spark, []), 5, 0.75
    )._matching_enough(
        spark.createDataFrame(pairs, "own_id long, other_id long"),
        spark.createDataFrame(postings, schema),
    )
    expected = sorted(list(pair) for pair in pairs if has_required_overlap(*pair))
    assert 0 < len(expected) < len(pairs)
    assert sorted_column(actual, "members") == expected


def test_deduplication_keeps_one_row_per_group(spark):
    text = corpora.random_text(random.Random(7), 100)
    rows = [
        (4, text),
        (4, text),
        (9, text + " more"),
        (None, text),
        (5, None),
        (6, None),
    ]
    rows += [(7, "a lesser text"), (7, "the greatest text")]
    documents = corpora.with_colliding_columns(corpora.table(spark, rows))
    deduplicated = drop_near_duplicates(documents)
    assert deduplicated.schema.names == documents.schema.names
    rows = sorted(deduplicated.collect())
    assert [row[:2] for row in rows] == [
        (4, text),
        (5, None),
        (6, None),
        (7, "the greatest text"),
    ]
    corpora.assert_colliding_columns_preserved(rows)


def test_skewed_exact_duplicates_are_grouped_with_their_near_duplicate(
    spark, monkeypatch
):
    monkeypatch.setattr("scholarweave.plans.limits.ROWS_PER_SLICE", 50)
    text = corpora.random_text(random.Random(9), 100)
    rows = [
        (0, f"{text} more"),
        *((doc_id, text) for doc_id in range(1, 300)),
        (300, "other"),
    ]
    groups = find_near_duplicate_groups(corpora.table(spark, rows))
    expected = [(doc_id, 0) for doc_id in range(300)] + [(300, 300)]
    assert sorted_rows(groups, "doc_id", "component_id") == expected


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(corpora.table(spark, [])).collect() == []


def test_near_duplicates_query_matches_reference_sql(spark, larger_sample_dir):
    actual = queries.near_duplicates(spark, larger_sample_dir).toArrow()
    assert len(actual["component_id"].unique()) < actual.num_rows
    assert_same_table(actual, brute_force.run_sql(larger_sample_dir, NEAR_DUPLICATES))
