"""Tests for SimHash fingerprints, fuzzy keys and near-duplicate groups against reference implementations."""

from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tenura.llm.components import connected_components
from tenura.llm.golay import compute_fuzzy_keys, find_nearby_codewords
from tenura.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    with_components,
)
from tenura.sources.literals import create_dataframe
from tests.llm.corpus import (
    to_multiset,
    documents,
    edge_case_rows,
    generate_text,
    tokenize,
)
from tests.support import collect_by_key


def reference_simhash(text):
    words = tokenize(text)
    shingles = [
        words[i : i + 3] for i in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    unsigned = sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )
    return unsigned - (unsigned >> 63 << 64)


def reference_component_roots(fingerprints, max_distance=3):
    roots = {}
    for root in sorted(fingerprints):
        frontier = [root] * (root not in roots)
        roots.setdefault(root, root)
        for node in frontier:
            neighbors = [
                x
                for x in fingerprints - roots.keys()
                if ((x ^ node) % 2**64).bit_count() <= max_distance
            ]
            roots |= dict.fromkeys(neighbors, root)
            frontier += neighbors
    return roots


def test_fingerprints_within_hamming_distance_three_share_a_key():
    error_masks = [
        sum(1 << bit for bit in bits)
        for size in range(4)
        for bits in combinations(range(64), size)
    ]
    for fingerprint in np.random.default_rng(0).integers(-(2**63), 2**63, 12):
        row_indices, keys = compute_fuzzy_keys(
            np.array(error_masks, np.uint64).view(np.int64) ^ fingerprint
        )
        assert len(
            np.unique(row_indices[np.isin(keys, keys[row_indices == 0])])
        ) == len(error_masks)


def test_words_have_one_or_six_codewords_and_random_keys_rarely_collide():
    rng = np.random.default_rng(1)
    assert set(
        np.bincount(find_nearby_codewords(rng.integers(0, 2**23, 5000))[0])
    ) == {1, 6}
    _, keys = compute_fuzzy_keys(rng.integers(-(2**63), 2**63, 20_000))
    assert len(keys) - len(np.unique(keys, sorted=True, return_counts=True)[0]) < 50


@pytest.mark.parametrize(("max_distance", "slice_rows"), [(3, 4), (1, 512)])
def test_components_match_reference_with_skewed_keys(spark, max_distance, slice_rows):
    rng = np.random.default_rng(2)
    bit_flips = np.bitwise_or.reduce(
        np.int64(1) << rng.integers(40, 64, (600, 4)), axis=1
    )
    fingerprints = set(
        (rng.integers(-(2**63), 2**63, 3).repeat(200) ^ bit_flips).tolist()
    )
    df = create_dataframe(spark, zip(fingerprints), "fingerprint long")
    actual = collect_by_key(
        with_components(df, max_distance, slice_rows), "fingerprint", "root"
    )
    assert actual == reference_component_roots(fingerprints, max_distance)


def test_connected_components_resolves_long_path_to_single_root(spark):
    path = np.random.default_rng(3).permutation(300).tolist()
    edges_df = create_dataframe(
        spark, (sorted(pair) for pair in zip(path, path[1:])), "root long, node long"
    )
    assert collect_by_key(
        connected_components(edges_df), "node", "root"
    ) == dict.fromkeys(range(1, 300), 0)


def test_grouping_and_deduplication_match_reference_on_edge_cases(spark):
    text = generate_text(99, 3000)
    rows = [
        *edge_case_rows(),
        (53, text),
        (52, text.upper()),
        (51, text + " more"),
        (None, text),
    ]
    fingerprints = {text: reference_simhash(text) for _, text in rows}
    roots = reference_component_roots(set(fingerprints.values()))

    def get_group_id(text):
        ids = [
            n
            for n, other in rows
            if n is not None and roots[fingerprints[other]] == roots[fingerprints[text]]
        ]
        return min(ids, default=None)

    df = documents(spark, rows)
    assert get_group_id(text) == 51
    assert to_multiset(find_near_duplicate_groups(df)) == Counter(
        (n, fingerprints[t], get_group_id(t)) for n, t in rows
    )
    deduplicated_df = drop_near_duplicates(df)
    assert deduplicated_df.dtypes == df.dtypes
    actual = Counter(
        (row.doc_id, roots[fingerprints[row.text]]) for row in deduplicated_df.collect()
    )
    assert actual == Counter(
        {(get_group_id(text), roots[fingerprints[text]]) for text in fingerprints}
    )


def test_handles_empty_input_and_rejects_unsupported_distance(spark):
    empty_df = documents(spark, [])
    assert (
        find_near_duplicate_groups(empty_df).collect()
        == drop_near_duplicates(empty_df).collect()
        == []
    )
    with pytest.raises(ValueError, match="from 0 to 3"):
        find_near_duplicate_groups(empty_df, max_distance=4)
