"""Joins with explicit strategy selection and cardinality checks."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenura.functions.expressions import with_expressions, to_aliased_columns
from tenura.functions.numbers import zero_if_null
from tenura.operators.checks import assert_rows

BROADCAST_BYTES = 16 << 20
ROW_OVERHEAD_BYTES = 64
SALT_BUCKETS = 1024
# The Bloom filter has at most 2 ** FILTER_WORD_BITS 64-bit words. Each key sets FILTER_MARKS bits in one word.
FILTER_WORD_BITS, FILTER_MARKS = 18, 3


def fits_broadcast(df: DataFrame, max_bytes: int = BROADCAST_BYTES) -> bool:
    """Return whether the DataFrame's measured size is within the broadcast threshold."""
    string_casts = ", ".join(f"string({name})" for name in df.columns)
    size_expr = zero_if_null(
        f"sum({ROW_OVERHEAD_BYTES} + octet_length(concat_ws('', {string_casts})))"
    )
    return df.agg(*to_aliased_columns(size=size_expr)).first().size <= max_bytes


def hint_shuffle_join(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join for an input that grows with the data, so neither side is broadcast.

    Spark estimates a projection's size as its share of the table's compressed files. It could
    underestimate millions of keys as a few megabytes and collect them on the driver.
    """
    return df.hint("merge")


def look_up(
    df: DataFrame, lookup_df: DataFrame, key: str | list[str], broadcast: bool
) -> DataFrame:
    """Left join a lookup table that is unique on the join key.

    Without `broadcast`, this is a shuffle join that relies on adaptive query execution to handle skew.
    """
    return df.join(
        F.broadcast(lookup_df) if broadcast else hint_shuffle_join(lookup_df),
        key,
        "left",
    )


def _assert_unique_join_key(df: DataFrame, key: str) -> DataFrame:
    first_values = {name: f"first({name})" for name in df.columns if name != key}
    # Repartition first, since unique keys gain nothing from map-side aggregation.
    counted_df = (
        df.repartition(key)
        .groupBy(key)
        .agg(*to_aliased_columns(**first_values, key_rows="count(*)"))
    )
    return assert_rows(
        counted_df, "key_rows = 1", f"a one-to-one join found a repeated {key}"
    ).drop("key_rows")


def join_one_to_one(key: str, base_df: DataFrame, *other_dfs: DataFrame) -> DataFrame:
    """Left join DataFrames one-to-one. Any action fails if an input has a duplicate join key.

    The check shares the join's partitioning, so it adds neither a shuffle nor a scan.
    """
    validated_dfs = (_assert_unique_join_key(df, key) for df in (base_df, *other_dfs))
    return reduce(
        lambda left, right: left.join(hint_shuffle_join(right), key, "left"),
        validated_dfs,
    )


def apply_bloom_filter(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Keep all rows whose key is in `keys_df` or is a false positive, without shuffling `df`.

    Only a bounded-size Bloom filter is broadcast. The false positive rate grows with the number of keys.
    """
    key_hash = f"xxhash64({key})"
    bloom_exprs = {
        "filter_word": f"shiftrightunsigned({key_hash}, {64 - FILTER_WORD_BITS})",
        "filter_marks": " | ".join(
            f"shiftleft(1L, int(shiftright({key_hash}, {6 * hash_index}) & 63))"
            for hash_index in range(FILTER_MARKS)
        ),
    }
    bloom_df = (
        with_expressions(keys_df, **bloom_exprs)
        .groupBy("filter_word")
        .agg(*to_aliased_columns(filter_bits="bit_or(filter_marks)"))
    )
    joined_df = with_expressions(df, **bloom_exprs).join(
        F.broadcast(bloom_df), "filter_word"
    )
    return joined_df.filter("(filter_bits & filter_marks) = filter_marks").select(
        *df.columns
    )


def salted_semi_join(
    df: DataFrame, keys_df: DataFrame, key: str, salt_by: str
) -> DataFrame:
    """Keep rows whose key is in `keys_df`, salting the join to spread skewed keys across partitions.

    The `salt_by` column should vary within a key. Only key and salt pairs that occur in `df` are
    matched against `keys_df`, so non-skewed keys are not replicated across all salts.
    """
    salted_df = with_expressions(df, salt=f"pmod(xxhash64({salt_by}), {SALT_BUCKETS})")
    matched_keys_df = (
        salted_df.select(key, "salt")
        .distinct()
        .join(keys_df.select(key), key, "left_semi")
    )
    return salted_df.join(matched_keys_df, [key, "salt"], "left_semi").select(
        *df.columns
    )
