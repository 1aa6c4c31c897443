"""Test the pre-tokenizer bypass for alphabetic words and hash collision handling in the word cache."""

from unittest.mock import Mock

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tenura.llm import queries, words
from tenura.llm.byte_pairs import BytePairEncoder
from tenura.llm.ragged import Ragged


@pytest.fixture
def library():
    return Tokenizer.from_file(
        queries.resolve_tokenizer_path(queries.BYTE_PAIR_TOKENIZER)
    )


def assert_token_ids_match_reference(encoder, reference_tokenizer, texts):
    actual = encoder.encode(Ragged.of_texts(pa.array(texts))).to_lists().tolist()
    assert actual == [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_alphabetic_words_bypass_pre_tokenizer(library):
    encoder = BytePairEncoder(library.to_str())
    encoder._tokenizer = Mock(spec=[])
    assert_token_ids_match_reference(
        encoder, library, ["Straße über déjà vu", " слово λόγος", "", "a" * 3000]
    )


def test_low_code_points_within_words_match_reference(library):
    texts = [f"{char}he t{char}{char}s {char}" for char in map(chr, range(0x900))]
    assert_token_ids_match_reference(BytePairEncoder(library.to_str()), library, texts)


def test_recognizes_alphabetic_added_tokens(library):
    library.add_tokens(["qzx"])
    assert_token_ids_match_reference(
        BytePairEncoder(library.to_str()), library, ["aqzxb qzx"]
    )


def test_word_cache_handles_hash_collisions(monkeypatch):
    monkeypatch.setattr(words, "xxh3_64_intdigest", len)
    cache = words.WordCache(lambda x: x)
    for batch in ([b"ab", b"cd", b"e"], [b"cd", b"fg", b"ab", b"hij"], [b"fg", b"e"]):
        assert cache(Ragged.of_texts(pa.array(batch))).to_binary().tolist() == batch
