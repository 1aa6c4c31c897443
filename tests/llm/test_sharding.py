"""Test shard balance, contiguous slot numbering and co-location of rows that share a key."""

import re
import zlib
from collections import Counter, defaultdict

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tenura.llm.sharding import (
    assign_balanced_shards,
    duplicate_text_keys,
    allocate_quotas_by_gain,
    allocate_quotas,
    shard_documents,
    write_shards,
)
from tests.llm.corpus import to_multiset, documents, edge_case_rows
from tests.support import executed_plan


def assert_balanced_and_contiguous(rows, num_shards):
    slots = [
        sorted(row.slot for row in rows if row.shard == shard)
        for shard in range(num_shards)
    ]
    assert all(shard_slots == list(range(len(shard_slots))) for shard_slots in slots)
    assert (
        sum(map(len, slots)) == len(rows)
        and max(map(len, slots)) - min(map(len, slots)) <= 1
    )


def test_colocates_duplicates_and_fills_shard_with_hot_key(spark):
    texts = (
        ["hot"] * 200
        + [f"group {n % 50}" for n in range(150)]
        + [f"single {n}" for n in range(253)]
    )
    sharded_df = shard_documents(documents(spark, enumerate(texts)), 6)
    rows = sharded_df.collect()
    shard_counts_by_text = defaultdict(Counter)
    assert_balanced_and_contiguous(rows, 6)
    for row in rows:
        shard_counts_by_text[texts[row.doc_id]][row.shard] += 1
    assert max(shard_counts_by_text.pop("hot").values()) >= 95
    assert (
        sum(len(shard_counts) > 1 for shard_counts in shard_counts_by_text.values())
        <= 3
    )
    assert not re.findall("Python|Arrow|Pandas", executed_plan(sharded_df))


def test_concentrates_hot_key_in_few_shards_without_splitting_small_groups(spark):
    group_key = F.expr(
        "CASE WHEN id < 2000 THEN -1 WHEN id < 2600 THEN id DIV 4 ELSE id END"
    )
    rows = assign_balanced_shards(
        spark.range(6000), F.array(group_key), [group_key.alias("group")], 12
    ).collect()
    assert_balanced_and_contiguous(rows, 12)
    hot_key_counts = Counter(row.shard for row in rows if row.group == -1)
    assert sum(count for _, count in hot_key_counts.most_common(4)) >= 1900
    small_group_assignments = {
        (row.group, row.shard) for row in rows if row.group != -1
    }
    assert len(small_group_assignments) == len(dict(small_group_assignments))


def test_swaps_between_full_shards_reduce_group_splits(spark):
    group_keys = F.array(F.col("id") % 100)

    def count_splits(steps):
        rows = assign_balanced_shards(
            spark.range(400), group_keys, [F.col("id")], 4, steps
        ).collect()
        assert_balanced_and_contiguous(rows, 4)
        return len({(row.id % 100, row.shard) for row in rows}) - 100

    assert count_splits(steps=4) < count_splits(steps=0) / 5


def test_assigns_all_edge_case_rows_independently_of_partitioning(spark):
    actual = shard_documents(documents(spark, edge_case_rows()), 24).collect()
    assert_balanced_and_contiguous(actual, 24)
    assert Counter(row[:3] for row in actual) == Counter(
        (
            (doc_id, 8, 0)
            if text is None
            else (doc_id, len(text.encode()) + 8, zlib.crc32(text.encode()))
        )
        for doc_id, text in edge_case_rows()
    )
    other_session = spark.newSession()
    other_session.conf.set("spark.sql.shuffle.partitions", "3")
    rerun_df = shard_documents(documents(other_session, reversed(edge_case_rows())), 24)
    assert to_multiset(rerun_df) == Counter(map(tuple, actual))


def test_write_shards_writes_each_row_once(spark, tmp_path):
    df = documents(spark, edge_case_rows())
    output_path = str(tmp_path / "shards")
    write_shards(df, duplicate_text_keys(), 3, output_path)
    output_df = spark.read.parquet(output_path)
    assert_balanced_and_contiguous(output_df.collect(), 3)
    assert sorted(output_df.columns) == sorted(df.columns)
    assert to_multiset(output_df.select("doc_id", "text")) == Counter(edge_case_rows())


def test_empty_input_returns_no_rows(spark):
    assert shard_documents(documents(spark, []), 24).collect() == []


SHARD_STRATEGY = st.integers(0, 4)


@given(
    st.dictionaries(
        st.tuples(SHARD_STRATEGY, SHARD_STRATEGY).filter(
            lambda move: move[0] != move[1]
        ),
        st.integers(1, 10**12),
    ),
    st.lists(st.integers(0, 5), min_size=5, max_size=5),
)
def test_quotas_never_exceed_shard_capacity(requested_moves, free_capacity):
    quotas = allocate_quotas(Counter(requested_moves), free_capacity)
    assert quotas <= Counter(requested_moves)
    for shard, free_slots in enumerate(free_capacity):
        assert (
            sum(quotas[other, shard] - quotas[shard, other] for other in range(5))
            <= free_slots
        )


def test_quotas_reject_only_moves_that_exceed_capacity():
    swaps = Counter({(0, 1): 10**12, (1, 0): 10**12})
    requested_moves = swaps + Counter({(3, 2): 4, (2, 0): 4})
    assert allocate_quotas(requested_moves, [1, 0, 0, 0]) == swaps + Counter(
        {(3, 2): 1, (2, 0): 1}
    )


def test_quotas_prioritize_highest_gain_across_source_shards():
    moves_by_gain = {3: Counter({(0, 2): 5}), 1: Counter({(1, 2): 5})}
    assert allocate_quotas_by_gain(moves_by_gain, [0, 0, 6]) == Counter(
        {(0, 2): 5, (1, 2): 1}
    )


def test_quotas_allow_swaps_with_unequal_gains():
    moves_by_gain = {3: Counter({(0, 1): 5}), 1: Counter({(1, 0): 2})}
    assert allocate_quotas_by_gain(moves_by_gain, [0, 0]) == Counter(
        {(0, 1): 2, (1, 0): 2}
    )
