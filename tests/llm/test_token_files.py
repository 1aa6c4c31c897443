"""Tests for grammar compression, random access and token file parity with the `tokenizers` library."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from tenura.errors import UnsupportedFormatError
from tenura.llm import queries
from tenura.llm.byte_pairs import BytePairEncoder
from tenura.llm.grammar import compress
from tenura.llm.ragged import Ragged
from tenura.llm.token_files import TokenFiles
from tenura.llm.words import WordCache
from tests.llm.corpus import documents, edge_case_rows


@pytest.fixture(scope="module")
def tokenizer_path():
    return queries.resolve_tokenizer_path(queries.BYTE_PAIR_TOKENIZER)


@given(st.lists(st.integers(0, 3), max_size=60), st.integers(1, 12), st.data())
def test_any_span_expands_to_original_ids(phrase, repeats, data):
    ids = np.array(phrase * repeats, np.int64)
    start, stop = sorted(data.draw(st.integers(0, len(ids))) for _ in range(2))
    grammar = compress(ids)
    assert grammar.expand(0, len(ids)).tolist() == ids.tolist()
    assert grammar.expand(start, stop).tolist() == ids[start:stop].tolist()


def test_runs_and_repeated_sequences_compress_to_nested_rules():
    run_grammar = compress(np.full(4096, 9))
    assert (
        run_grammar.lengths.tolist() == [2**power for power in range(1, 11)]
        and len(run_grammar.sequence) == 4
    )
    repeat_grammar = compress(np.tile(np.random.default_rng(0).permutation(500), 40))
    assert len(repeat_grammar.sequence) < 40 and repeat_grammar.lengths.max() >= 500


def test_repeated_ascending_ids_produce_shallow_grammar():
    grammar = compress(np.tile(np.arange(4000), 5))
    assert np.median(grammar.lengths) < 8 and len(grammar.sequence) == 5


def test_uses_32_bit_symbols_when_distinct_ids_overflow_16_bits():
    ids = np.r_[np.arange(70_000) * 3, np.tile([5, 200_001, 7], 50)]
    grammar = compress(ids)
    assert grammar.sequence.itemsize == 4 and len(grammar.sequence) < 70_020
    assert (grammar.expand(0, len(ids)) == ids).all()


@pytest.mark.parametrize("distinct", [50_000, 70_000])
def test_long_repeated_sequences_compress_regardless_of_rule_count(distinct):
    ids = np.tile(np.random.default_rng(2).permutation(distinct), 16)
    grammar = compress(ids)
    assert len(grammar.sequence) <= 64
    assert (grammar.expand(0, len(ids)) == ids).all()
    assert (grammar.expand(123_456, 234_567) == ids[123_456:234_567]).all()


def test_uses_all_16_bit_symbols_when_32_bit_output_is_larger():
    rng = np.random.default_rng(3)
    ids = np.r_[rng.integers(0, 50_000, 400_000), np.tile(rng.permutation(20_000), 5)]
    grammar = compress(ids)
    assert (
        grammar.sequence.itemsize == 2
        and len(grammar.terminals) + len(grammar.rules) == 1 << 16
    )
    assert (grammar.expand(0, len(ids)) == ids).all()


def test_pretokenization_preserves_token_ids(tokenizer_path):
    fragments = [
        *" \n\t\u00a0\u0085\u1680\u2003\u3000\x1c'.,sdé梦😀1",
        "  ",
        "'ll",
        "the",
        "<|endoftext|>",
        "—",
    ]
    rng = np.random.default_rng(1)
    tokenizer = Tokenizer.from_file(tokenizer_path)
    encoder = BytePairEncoder(tokenizer.to_str())
    for _ in range(2):
        texts = ["".join(rng.choice(fragments, size % 14)) for size in range(4000)]
        actual = encoder.encode(Ragged.of_texts(pa.array(texts))).to_lists().tolist()
        assert actual == [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
    tokenizer.enable_truncation(5)
    with pytest.raises(UnsupportedFormatError, match="no truncation"):
        BytePairEncoder(tokenizer.to_str())


def test_cached_words_are_not_reencoded_until_cache_is_full():
    cache_misses = []

    def encode(words):
        cache_misses.extend(words.to_binary().tolist())
        return words

    cache = WordCache(encode, capacity=5)
    for words in ([b"ab", b"c"], [b"def", b"ab"], [b"c"]):
        assert cache(Ragged.of_texts(pa.array(words))).to_binary().tolist() == words
    assert cache_misses == [b"ab", b"c", b"def", b"c"]


def test_edge_cases_round_trip_in_id_order_with_random_access(
    spark, tmp_path, tokenizer_path
):
    token_files = TokenFiles(spark, str(tmp_path))
    tokenizer = Tokenizer.from_file(tokenizer_path)
    token_files.write(
        documents(spark, edge_case_rows()), tokenizer_path, shard_bytes=700
    )
    rows = token_files.documents().orderBy("start").collect()
    ids = [np.frombuffer(row.ids, "<u4").tolist() for row in rows]
    assert Counter(
        (row.doc_id, *token_ids) for row, token_ids in zip(rows, ids)
    ) == Counter(
        (n, *tokenizer.encode(text or "", add_special_tokens=False).ids, 0)
        for n, text in edge_case_rows()
    )
    assert [row.doc_id for row in rows] == [
        *sorted(n for n, _ in edge_case_rows() if n is not None),
        None,
        None,
    ]
    assert [row.start for row in rows] == np.cumsum([0, *map(len, ids)])[:-1].tolist()

    stream = b"".join(row.ids for row in rows)
    for start, stop in (
        (3, 5000),
        (40_001, 40_002),
        (7, 7),
        (len(stream) // 4 - 2, 10**12),
    ):
        chunks = token_files.span(start, stop).orderBy("start").collect()
        assert b"".join(chunk.ids for chunk in chunks) == stream[4 * start : 4 * stop]


def test_empty_corpus_is_readable_and_cannot_be_overwritten(
    spark, tmp_path, tokenizer_path
):
    token_files = TokenFiles(spark, str(tmp_path))
    token_files.write(documents(spark, []), tokenizer_path)
    assert token_files.documents().collect() == []
    with pytest.raises(AnalysisException, match="already exists"):
        token_files.write(documents(spark, [(1, "text")]), tokenizer_path)
