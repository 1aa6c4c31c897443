"""Test the prefix table against naive BPE merging and the codec against SentencePiece."""

import base64
import hashlib
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from tenura.errors import UnsupportedFormatError
from tenura.llm import queries
from tenura.llm.pieces import (
    PieceCodec,
    decode_pieces,
    encode_pieces,
    piece_codec,
    read_piece_model,
)
from tenura.llm.prefix_table import PrefixTable
from tenura.llm.ragged import Ragged
from tests.llm.corpus import to_multiset, documents, edge_case_rows
from tests.support import collect_by_key


@pytest.fixture(scope="module")
def model_path():
    return queries.resolve_tokenizer_path(queries.PIECE_MODEL)


@pytest.fixture(scope="module")
def library(model_path):
    return SentencePieceProcessor(model_file=model_path)


def apply_bpe_merges(word, ranks):
    symbols = list(word)
    while merges := [
        (ranks[a + b], index)
        for index, (a, b) in enumerate(pairwise(symbols))
        if a + b in ranks
    ]:
        index = min(merges)[1]
        symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
    return symbols


@given(
    st.dictionaries(
        st.text("ab", min_size=2, max_size=5), st.integers(0, 6), max_size=25
    ),
    st.lists(st.text("aaabbbc", max_size=30), min_size=1, max_size=8),
    st.sampled_from([1, 30]),
)
def test_prefix_table_matches_naive_bpe_with_tied_and_unordered_ranks(
    ranks, words, repeats
):
    piece_to_id = {piece: token_id for token_id, piece in enumerate(["a", "b", *ranks])}
    actual = PrefixTable(piece_to_id, ranks).encode(
        Ragged.of_texts(pa.array(words * repeats))
    )
    expected = [
        piece_to_id.get(symbol, len(piece_to_id))
        for word in words
        for symbol in apply_bpe_merges(word, ranks)
    ]
    assert actual[actual >= 0].tolist() == expected * repeats


def test_encode_matches_sentencepiece_on_concatenated_pieces_and_long_words(
    model_path, library
):
    rng = np.random.default_rng(0)
    piece_sequences = [
        library.id_to_piece(rng.integers(0, 32_000, 6).tolist()) for _ in range(6000)
    ]
    texts = [
        "".join(pieces).replace("\u2581", " " * (n % 3))
        for n, pieces in enumerate(piece_sequences)
    ]
    texts += [
        base64.b64encode(rng.bytes(150_000)).decode(),
        "ab" * 9000,
        " " * 5003,
        "=" * 4001,
    ]
    actual = piece_codec(read_piece_model(model_path)).encode(
        Ragged.of_texts(pa.array(texts))
    )
    assert actual.to_lists().tolist() == library.encode(texts)


def test_decode_matches_sentencepiece_on_arbitrary_ids(spark, model_path, library):
    rng = np.random.default_rng(1)
    candidate_ids = [
        0,
        1,
        2,
        35,
        259,
        264,
        28705,
        28706,
        198,
        172,
        229,
        133,
        175,
        243,
        162,
    ]
    rows = [(n, rng.choice(candidate_ids, n % 9).tolist()) for n in range(1500)]
    df = documents(
        spark,
        [*rows, (-1, None), (-2, [None, 264, 32_000, -5])],
        "doc_id long, x array<int>",
    )
    actual = collect_by_key(
        decode_pieces(df.withColumn("ids", df.x), model_path), "doc_id", "text"
    )
    assert actual == {doc_id: library.decode(ids) or "" for doc_id, ids in rows} | {
        -1: "",
        -2: "a",
    }


def test_round_trip_matches_sentencepiece_on_edge_cases(spark, model_path, library):
    def build_expected_row(doc_id, text):
        ids = library.encode(text or "")
        hash_inputs = (",".join(map(str, ids)), library.decode(ids) or "")
        return (
            doc_id,
            len(ids),
            *(hashlib.sha256(value.encode()).hexdigest() for value in hash_inputs),
        )

    encoded_df = encode_pieces(
        documents(spark, edge_case_rows()), model_path, round_trip=True
    )
    assert to_multiset(queries.compute_piece_digests(encoded_df)) == Counter(
        build_expected_row(*row) for row in edge_case_rows()
    )
    assert encode_pieces(documents(spark, []), model_path).collect() == []
    # These bytes are intentionally invalid UTF-8.
    invalid_utf8_df = spark.range(1).selectExpr(
        "id AS doc_id", "string(X'61FF62') AS text"
    )
    assert encode_pieces(invalid_utf8_df, model_path).first().ids == library.encode(
        "a\ufffdb"
    )


def test_rejects_model_without_byte_fallback(model_path):
    model = ModelProto.FromString(read_piece_model(model_path))
    model.trainer_spec.byte_fallback = False
    with pytest.raises(UnsupportedFormatError, match="byte fallback"):
        PieceCodec(model.SerializeToString())
