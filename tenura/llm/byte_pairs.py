"""Batch text encoding with a byte-level BPE tokenizer from the `tokenizers` library.

These tokenizers always split where whitespace follows non-whitespace, and where punctuation follows
a letter. Texts are split at those boundaries, and only segments missing from the worker's cache are
tokenized. Most segments are plain runs of letters that the pre-tokenizer would not split, so they go
directly to the BPE model.
"""

import json
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tenura.errors import UnsupportedFormatError
from tenura.llm.ragged import Ragged, lengths_to_offsets
from tenura.llm.words import SPACE, WordCache, split_before, distinct_words

WORDS_PER_CALL, PLAIN_WORDS_PER_CALL = 64, 16
# In UTF-8, every non-ASCII whitespace character starts with one of these bytes.
MULTIBYTE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
# This byte never occurs in valid UTF-8. A byte-level vocabulary maps it to the same code point.
SEPARATOR_BYTE = 0xFF
# A byte-level vocabulary maps these bytes to code points starting at U+0100.
UNPRINTABLE_BYTES = (*range(0x21), *range(0x7F, 0xA1), 0xAD)


def _find_safe_split_points(data: np.ndarray) -> np.ndarray:
    """Return a mask of spaces and line feeds after definite non-whitespace, and of `.` and `,` after a-z."""
    mask = (data == SPACE) | (data == ord("\n"))
    mask[1:] &= data[:-1] > SPACE
    after_multibyte = np.flatnonzero(mask[1:] & (data[:-1] >= 0x80)) + 1
    for width in (2, 3):
        mask[
            after_multibyte[
                np.isin(
                    data.take(after_multibyte - width, mode="clip"),
                    MULTIBYTE_SPACE_LEAD_BYTES,
                )
            ]
        ] = False
    before_punct = np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(",")))
    mask[before_punct + 1] = (data[before_punct] >= ord("a")) & (
        data[before_punct] <= ord("z")
    )
    return mask


def _validate_tokenizer(config: dict) -> None:
    pre_tokenizer = config["pre_tokenizer"] or {}
    requirements = {
        "a byte-level splitter": pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True),
        "no added leading space": not pre_tokenizer.get("add_prefix_space"),
        **{
            f"no {step}": not config.get(step)
            for step in ("normalizer", "truncation", "padding")
        },
        "no dropout": not config["model"].get("dropout"),
        "added tokens that no cut can divide and that leave their surroundings alone": all(
            all("!" <= char <= "~" and char not in ".," for char in token["content"])
            and not (token["lstrip"] or token["rstrip"] or token["single_word"])
            for token in config["added_tokens"]
        ),
    }
    if unmet := [
        requirement for requirement, is_met in requirements.items() if not is_met
    ]:
        raise UnsupportedFormatError(f"the tokenizer must have {', '.join(unmet)}")


def _supports_word_separator(config: dict) -> bool:
    """Check whether plain words get the same ids when joined by `SEPARATOR_BYTE` as when encoded alone."""
    model = config["model"]
    separator = chr(SEPARATOR_BYTE)
    return (
        model.get("type") == "BPE"
        and not any(
            map(
                model.get,
                ("continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"),
            )
        )
        and [token for token in model["vocab"] if separator in token] == [separator]
        and not any(token["content"].isalpha() for token in config["added_tokens"])
    )


class _PlainWordEncoder:
    """Encodes plain words (letters with an optional leading space), bypassing the pre-tokenizer."""

    def __init__(self, tokenizer: Tokenizer, kind: np.dtype) -> None:
        pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
        letters = (
            char
            for char in map(chr, range(0x800))
            if char.isalpha() and len(pre_tokenize(f"a{char}")) == 1
        )
        self._pattern = f"^ ?[{''.join(letters)}]+$"
        self._kind = kind
        self._merger = Tokenizer(tokenizer.model)
        self._parting_id = tokenizer.token_to_id(chr(SEPARATOR_BYTE))
        self._characters = np.arange(0x100, dtype="<u2")
        self._characters[list(UNPRINTABLE_BYTES)] = 0x100 + np.arange(
            len(UNPRINTABLE_BYTES)
        )

    def among(self, words: Ragged) -> np.ndarray:
        """Return a boolean mask of the plain words."""
        return pc.match_substring_regex(
            words.to_binary().cast("large_string"), self._pattern
        ).to_numpy(False)

    def encode(self, words: Ragged) -> Ragged:
        """Return the token ids for each plain word."""
        delimited = words.append(SEPARATOR_BYTE)
        text = self._characters.take(delimited.values).tobytes().decode("utf-16-le")
        bounds = pairwise(
            [*delimited.offsets[:-1:PLAIN_WORDS_PER_CALL].tolist(), len(text)]
        )
        encoded_chunks = (
            _encode_with_tokenizer(self._merger, text[start:end])
            for start, end in bounds
        )
        ids = np.fromiter(chain.from_iterable(encoded_chunks), self._kind)
        word_ends = np.flatnonzero(ids == self._parting_id)
        return Ragged(
            np.delete(ids, word_ends),
            np.append(0, word_ends - np.arange(len(word_ends))),
        )


def _encode_with_tokenizer(tokenizer: Tokenizer, text: str) -> list[int]:
    return tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids


class BytePairEncoder:
    """Produces the same token ids as `Tokenizer.encode(text, add_special_tokens=False)`."""

    def __init__(self, tokenizer_json: str) -> None:
        config = json.loads(tokenizer_json)
        _validate_tokenizer(config)
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._kind = np.min_scalar_type(len(self._token_bytes))
        self._plain = (
            _PlainWordEncoder(self._tokenizer, self._kind)
            if _supports_word_separator(config)
            else None
        )
        self._memory = WordCache(self._new_words if self._plain else self._ask_library)

    def encode(self, texts: Ragged) -> Ragged:
        """Return the token ids for each text. Input must be valid UTF-8."""
        words, offsets = split_before(texts, _find_safe_split_points(texts.values))
        unique_words, inverse_indices = distinct_words(words)
        return self._memory(unique_words).take(inverse_indices).joined(offsets)

    def _new_words(self, words: Ragged) -> Ragged:
        is_plain = self._plain.among(words)
        plain = np.flatnonzero(is_plain)
        non_plain = np.flatnonzero(~is_plain)
        ids = Ragged.concat(
            [
                self._plain.encode(words.take(plain)),
                self._ask_library(words.take(non_plain)),
            ]
        )
        return ids.take(np.argsort(np.append(plain, non_plain), kind="stable"))

    def _ask_library(self, words: Ragged) -> Ragged:
        """Encode with the full tokenizer, concatenating words only at boundaries it will split again."""
        is_chunk_start = ~_find_safe_split_points(words.values)[words.offsets[:-1]]
        is_chunk_start[::WORDS_PER_CALL] = True
        chunks = (
            words.joined(np.append(np.flatnonzero(is_chunk_start), len(words)))
            .to_binary()
            .tolist()
        )
        encoded_chunks = (
            _encode_with_tokenizer(self._tokenizer, chunk.decode()) for chunk in chunks
        )
        ids = np.fromiter(chain.from_iterable(encoded_chunks), self._kind)
        return Ragged(
            ids,
            np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), words.offsets),
        )


@lru_cache(maxsize=1)
def byte_pair_encoder(tokenizer_json: str) -> BytePairEncoder:
    """Return the encoder for the given tokenizer JSON, cached per process."""
    return BytePairEncoder(tokenizer_json)
