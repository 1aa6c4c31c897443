"""Splitting batches of texts into words, and encoding each distinct word only once."""

from collections.abc import Callable, Iterable, Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from tenura.llm.ragged import Ragged

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SPACE = ord(" ")
CHUNK_BYTES = 1 << 20

_OTHER_WHITESPACE = "\t\n\v\f\r"
_NORMALISATION_TABLE = bytes.maketrans(
    (ascii_uppercase + _OTHER_WHITESPACE).encode(),
    (ascii_lowercase + " " * len(_OTHER_WHITESPACE)).encode(),
)


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], size: int = CHUNK_BYTES
) -> Iterator[tuple[pa.RecordBatch, Ragged]]:
    """Yield (batch slice, text bytes) chunks with about `size` bytes of `text` each, never splitting a row."""
    for batch in batches:
        texts = Ragged.of_texts(batch["text"])
        for start, end in texts.portions(size):
            yield batch.slice(start, end - start), texts.slice(start, end)


def split_words(texts: Ragged) -> tuple[Ragged, np.ndarray]:
    """Split texts into words, returning all words and each text's offset into them.

    Words are the matches of `WORD_PATTERN` with A-Z lower-cased. Each is prefixed with one space, so that
    consecutive words form a space-joined phrase.
    """
    prefixed = texts.prepend(SPACE)
    normalised = np.frombuffer(
        prefixed.values.tobytes().translate(_NORMALISATION_TABLE), np.uint8
    )
    keep_mask = normalised != SPACE
    starts = np.flatnonzero(keep_mask[1:] & ~keep_mask[:-1])
    keep_mask[starts] = True
    word_bytes = normalised[keep_mask]
    words = Ragged(
        word_bytes, np.append(np.flatnonzero(word_bytes == SPACE), len(word_bytes))
    )
    return words, np.searchsorted(starts, prefixed.offsets)


def split_before(texts: Ragged, split_mask: np.ndarray) -> tuple[Ragged, np.ndarray]:
    """Split texts before each byte set in `split_mask`, returning all segments and each text's offset into them."""
    is_boundary = np.append(split_mask, True)
    is_boundary[texts.offsets] = True
    offsets = np.flatnonzero(is_boundary)
    return Ragged(texts.values, offsets), np.searchsorted(offsets, texts.offsets)


def distinct_words(words: Ragged) -> tuple[Ragged, np.ndarray]:
    """Dictionary-encode byte strings, returning the distinct values and each input's index into them."""
    encoded = pc.dictionary_encode(
        words.to_binary(), memory_pool=pa.system_memory_pool()
    )
    return Ragged.of_texts(encoded.dictionary), encoded.indices.to_numpy()


class WordCache:
    """Caches the results of a word-to-ids encoder so that each word is encoded once.

    Words are hashed only on lookup, and compared in full with the cached candidate to guard against collisions.
    The cache is cleared whenever the cached words exceed `capacity` bytes.
    """

    def __init__(
        self, encode: Callable[[Ragged], Ragged], capacity: int = 16 << 20
    ) -> None:
        self._encode = encode
        self._capacity = capacity
        self._forget()

    def __call__(self, words: Ragged) -> Ragged:
        """Return the ids of each word. The words must be distinct."""
        if len(self._words.values) > self._capacity:
            self._forget()
        keys = words.to_binary()
        hashes = np.fromiter(
            map(xxh3_64_intdigest, keys.to_numpy(False)), np.uint64, len(words)
        )
        order = np.argsort(hashes)
        rows = np.full(len(words), -1)
        positions = np.searchsorted(self._hashes, hashes[order])
        if len(self._rows):
            rows[order] = self._rows.take(positions, mode="clip")
            cached_keys = pc.take(
                self._words.to_binary(), rows, memory_pool=pa.system_memory_pool()
            )
            rows[pc.not_equal(cached_keys, keys).to_numpy(False)] = -1
        misses = np.flatnonzero(rows < 0)
        sorted_miss_mask = rows[order] < 0
        new_words, rows[misses] = words.take(misses), len(self._rows) + np.arange(
            len(misses)
        )
        self._ids, self._words = _append_ragged(
            self._ids, self._encode(new_words)
        ), _append_ragged(self._words, new_words)
        self._hashes = np.insert(
            self._hashes, positions[sorted_miss_mask], hashes[order[sorted_miss_mask]]
        )
        self._rows = np.insert(
            self._rows, positions[sorted_miss_mask], rows[order[sorted_miss_mask]]
        )
        starts = self._ids.offsets.take(rows)
        return Ragged.of_spans(
            self._ids.values, starts, self._ids.offsets.take(rows + 1) - starts
        )

    def _forget(self) -> None:
        self._words = self._ids = Ragged(np.zeros(0, np.uint8), np.zeros(1, np.int64))
        self._hashes, self._rows = np.zeros(0, np.uint64), np.zeros(0, np.int32)


def _append_ragged(rows: Ragged, new_rows: Ragged) -> Ragged:
    offsets = np.append(rows.offsets, len(rows.values) + new_rows.offsets[1:])
    return Ragged(np.append(rows.values, new_rows.values), offsets)
