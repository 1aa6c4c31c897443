"""Near-duplicate detection with 64-bit SimHash fingerprints and Golay-code fuzzy keys.

Fingerprints are deduplicated before the search. Those that share a key are bucketed together and
verified by Hamming distance. Each task emits only enough edges to connect its matches, so a large
group of near duplicates never produces a quadratic number of edges.
"""

from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tenura.llm.components import connected_components, union_sets
from tenura.llm.frames import (
    select_id_and_text,
    repeat_documents,
    row_key,
    ship_library,
    get_shuffle_partitions,
)
from tenura.llm.golay import MAX_DISTANCE, compute_fuzzy_keys
from tenura.llm.ragged import Ragged, lengths_to_offsets
from tenura.llm.words import CHUNK_BYTES, split_words
from tenura.operators.joins import fits_broadcast, look_up
from tenura.sources.scratch import materialize

SHINGLE_WORDS = 3
HASH_SEED = 42
SLICE_ROWS = 512
BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)


def _hash_shingles(texts: Ragged, shingle_words: int) -> Ragged:
    words, offsets = split_words(texts)
    word_counts = np.diff(offsets)
    shingle_counts = np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    shingle_starts = Ragged.of_spans(
        np.arange(len(words)), offsets[:-1], shingle_counts
    ).values
    shingle_ends = shingle_starts + np.repeat(
        np.minimum(word_counts, shingle_words), shingle_counts
    )
    word_bytes = words.values.tobytes()
    spans = zip(
        (words.offsets[shingle_starts] + 1).tolist(),
        words.offsets[shingle_ends].tolist(),
    )
    hashes = np.array(
        [xxh64_intdigest(word_bytes[start:stop], HASH_SEED) for start, stop in spans],
        "<u8",
    )
    return Ragged(hashes, lengths_to_offsets(shingle_counts))


def _majority_bits(hashes: Ragged) -> np.ndarray:
    bin_offsets = hashes.owners() * 256
    bit_counts = []
    for byte_values in hashes.values.view(np.uint8).reshape(-1, 8).T:
        histogram = np.bincount(bin_offsets + byte_values, minlength=256 * len(hashes))
        bit_counts.append(histogram.reshape(-1, 256) @ BYTE_TO_BITS)
    majority = 2 * np.hstack(bit_counts) > hashes.lengths[:, None]
    return np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()


def _fingerprint_column(shingle_words: int) -> Column:
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    @F.arrow_udf("long")
    def simhash(column: pa.Array) -> pa.Array:
        texts = Ragged.of_texts(column)
        fingerprints = np.zeros(len(column), np.int64)
        for start, end in texts.portions(CHUNK_BYTES):
            fingerprints[start:end] = _majority_bits(
                _hash_shingles(texts.slice(start, end), shingle_words)
            )
        return pa.array(fingerprints)

    return simhash("text").alias("fingerprint")


def _emit_fuzzy_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fingerprints = batch["fingerprint"].to_numpy()
        row_indices, keys = compute_fuzzy_keys(fingerprints)
        yield pa.record_batch({"key": keys, "fingerprint": fingerprints[row_indices]})


def _assign_buckets(keyed: DataFrame, slice_rows: int) -> DataFrame:
    """Assign fingerprints to bounded-size buckets so that any two with a common key share a bucket.

    Hot keys are salted into slices by fingerprint hash, with one bucket per pair of slices.
    """
    slice_counts = keyed.groupBy("key").agg(
        F.ceil(F.count("*") / slice_rows).alias("slices")
    )
    hot_keys = materialize(slice_counts.filter("slices > 2"))
    slice_id = F.pmod(F.xxhash64("fingerprint"), "slices")
    other_slices = F.array_remove(F.sequence(F.lit(0), F.col("slices") - 1), slice_id)
    bucket = F.xxhash64(
        "key", F.least(slice_id, "partner"), F.greatest(slice_id, "partner")
    )
    return (
        look_up(keyed, hot_keys, "key", fits_broadcast(hot_keys))
        .withColumn("partner", F.explode_outer(other_slices))
        .select(bucket.alias("bucket"), "fingerprint")
    )


def _build_spanning_edges(
    buckets: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    """Compare all pairs within each bucket and return edges from matched nodes to their component roots."""
    distinct, nodes = np.unique(fingerprints, return_inverse=True)
    roots = np.arange(len(distinct))
    indices = np.arange(len(buckets))
    remaining_in_bucket = np.searchsorted(buckets, buckets, "right") - indices - 1
    for offset in count(1):
        indices = indices[remaining_in_bucket[indices] >= offset]
        if len(indices) == 0:
            break
        distances = np.bitwise_count(
            (fingerprints[indices] ^ fingerprints[indices + offset]).view(np.uint64)
        )
        matches = indices[distances <= max_distance]
        roots = union_sets(roots, nodes[matches], nodes[matches + offset])
    non_roots = np.flatnonzero(roots != np.arange(len(roots)))
    return pa.record_batch(
        {"node": distinct[non_roots], "root": distinct[roots[non_roots]]}
    )


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Verify candidates sorted by bucket. A batch's last bucket may be incomplete, so it is carried over."""
    buckets = fingerprints = np.zeros(0, np.int64)
    for batch in filter(len, batches):
        buckets = np.concatenate([buckets, batch["bucket"].to_numpy()])
        fingerprints = np.concatenate([fingerprints, batch["fingerprint"].to_numpy()])
        last_bucket_start = np.searchsorted(buckets, buckets[-1])
        yield _build_spanning_edges(
            buckets[:last_bucket_start], fingerprints[:last_bucket_start], max_distance
        )
        buckets = buckets[last_bucket_start:]
        fingerprints = fingerprints[last_bucket_start:]
    yield _build_spanning_edges(buckets, fingerprints, max_distance)


def with_components(
    df: DataFrame, max_distance: int = MAX_DISTANCE, slice_rows: int = SLICE_ROWS
) -> DataFrame:
    """Add a `root` column holding the smallest `fingerprint` in each row's connected component.

    Fingerprints are connected if their Hamming distance is at most `max_distance`, which can be up to
    three. The search is exact; `slice_rows` only controls how finely hot keys are split.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"the fuzzy keys cover distances from 0 to {MAX_DISTANCE}")
    ship_library(df.sparkSession)
    df = materialize(df)
    # Each fingerprint expands to about 50 rows, so set the partition count to prevent coalescing.
    num_partitions = get_shuffle_partitions(df.sparkSession)
    distinct = (
        df.select("fingerprint").distinct().repartition(num_partitions, "fingerprint")
    )
    keyed = materialize(distinct).mapInArrow(
        _emit_fuzzy_keys, "key long, fingerprint long"
    )
    bucketed = (
        _assign_buckets(keyed, slice_rows)
        .repartition("bucket")
        .sortWithinPartitions("bucket")
    )
    edges = bucketed.mapInArrow(
        partial(_verify_candidates, max_distance=max_distance), "node long, root long"
    )
    components = connected_components(materialize(edges.distinct())).withColumnRenamed(
        "node", "fingerprint"
    )
    return df.join(components, "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return (doc_id, fingerprint, component_id) per document; `component_id` is its group's smallest id.

    A fingerprint bit is set if it is set in more than half of the shingles' XXH64 hashes, so ties give
    0. Only A-Z is lower-cased, and a text with fewer than `shingle_words` words is a single shingle.
    Null, empty and blank texts have fingerprint 0 and are matched like any other. Duplicate rows are
    preserved. Rows with null ids are grouped normally, but `component_id` is null only if every id in
    the group is null. Other columns are ignored.
    """
    ship_library(documents.sparkSession)
    fingerprinted = select_id_and_text(documents).select(
        "doc_id", _fingerprint_column(shingle_words)
    )
    members = materialize(with_components(fingerprinted, max_distance))
    component_ids = materialize(
        members.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    )
    return members.join(component_ids, "root").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per group from `find_near_duplicate_groups`, with all columns unchanged.

    The row with the smallest id is kept, with nulls ordered last. Ties are broken by row content, so
    the result is deterministic.
    """
    ship_library(documents.sparkSession)
    join_key = row_key()
    fingerprinted = select_id_and_text(documents).select(
        "doc_id", join_key.alias("row_key"), _fingerprint_column(shingle_words)
    )
    sort_key = F.struct(F.isnull("doc_id"), "doc_id", "row_key")
    groups = with_components(fingerprinted, max_distance).groupBy("root")
    representatives = groups.agg(
        F.min_by("row_key", sort_key).alias("row_key"), F.lit(1).alias("copies")
    )
    return repeat_documents(documents, join_key, representatives)
