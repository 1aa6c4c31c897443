"""BPE encoding by dynamic programming, without replaying merges over the text.

A sequence of pieces is the encoding of its text if and only if every adjacent pair is compatible,
meaning that it encodes to itself. Each prefix of a text therefore has exactly one possible last
piece: the one that ends there and is compatible with the last piece of the preceding text. An
Aho-Corasick automaton finds the pieces ending at each position, a table stores the last piece of
every prefix, and the ids are recovered by backtracking through that table.
"""

from collections.abc import Mapping
from functools import lru_cache
from itertools import pairwise

import numpy as np

from tenura.llm.ragged import Ragged, lengths_to_offsets
from tenura.llm.words import split_before

NO_MERGE_RANK = np.iinfo(np.int32).max
COMPATIBILITY_CACHE_BITS = 20
PAIR_HASH_BITS = 18
# With fewer unfinished words than this, a vectorised step is slower than a scalar loop.
SMALL_BATCH_WORDS = 24


def _hash_char_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash character pairs. A collision is harmless: it only skips an optional split."""
    return left * 131 + right & (1 << PAIR_HASH_BITS) - 1


def _merge_history(
    piece: str, ids: Mapping[str, int], ranks: Mapping[str, int]
) -> list[tuple] | None:
    """Return the merge steps that build a piece from its characters, or None if its text encodes differently.

    Each step holds the ids of the current first and last symbols, and the rank of the next merge.
    """
    symbols, steps = list(piece), []
    while len(symbols) > 1:
        rank, pos = min(
            (ranks.get(a + b, NO_MERGE_RANK), pos)
            for pos, (a, b) in enumerate(pairwise(symbols))
        )
        if rank == NO_MERGE_RANK:
            return None
        steps.append((ids[symbols[0]], ids[symbols[-1]], rank))
        symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
    return [*steps, (ids[piece], ids[piece], NO_MERGE_RANK)]


class _AhoCorasickAutomaton:
    """An array-backed Aho-Corasick automaton over the pieces. State 0 is the root (no prefix matched)."""

    def __init__(self, ids: Mapping[str, int], sentinel_id: int) -> None:
        prefixes = sorted(
            {piece[:end] for piece in ids for end in range(len(piece) + 1)}, key=len
        )
        states = {prefix: state for state, prefix in enumerate(prefixes)}
        continuation_chars = sorted({char for piece in ids for char in piece[1:]})
        # Column 0 is shared by the many characters that never appear after the first position of a piece.
        self._columns = np.zeros(0x110000, np.min_scalar_type(len(continuation_chars)))
        self._columns[list(map(ord, continuation_chars))] = np.arange(
            1, len(continuation_chars) + 1
        )
        self._beginnings = np.zeros(0x110000, np.min_scalar_type(len(states)))
        self._moves = np.zeros(
            (len(states), len(continuation_chars) + 1), self._beginnings.dtype
        )
        for prefix in prefixes[1:]:
            if len(prefix) == 1:
                self._beginnings[ord(prefix)] = states[prefix]
            else:
                self._moves[states[prefix[:-1]], self._columns[ord(prefix[-1])]] = (
                    states[prefix]
                )

        self.longest = np.full(len(states), sentinel_id, np.int32)
        self.shorter = np.full(sentinel_id + 1, sentinel_id, np.int32)
        for state, prefix in enumerate(prefixes[1:], 1):
            suffix_link = next(
                states[prefix[start:]]
                for start in range(1, len(prefix) + 1)
                if prefix[start:] in states
            )
            # States are ordered by prefix length, so the larger of two target states is the longer match.
            np.maximum(
                self._moves[state], self._moves[suffix_link], out=self._moves[state]
            )
            self.longest[state] = ids.get(prefix, self.longest[suffix_link])
            if prefix in ids:
                self.shorter[ids[prefix]] = self.longest[suffix_link]

    def step(self, states: np.ndarray, code_points: np.ndarray) -> np.ndarray:
        """Advance each state by one character and return the new states."""
        return np.maximum(
            self._moves[states, self._columns[code_points]],
            self._beginnings[code_points],
        )


class _CompatibilityChecker:
    """Checks that no merge crosses the boundary between two pieces by replaying their merge histories."""

    def __init__(
        self,
        ids: Mapping[str, int],
        ranks: Mapping[str, int],
        histories: Mapping[int, list],
        sentinel_id: int,
    ) -> None:
        self._width = sentinel_id + 1
        rows = [
            histories.get(piece_id, [(sentinel_id, sentinel_id, NO_MERGE_RANK)])
            for piece_id in range(self._width)
        ]
        self._starts = lengths_to_offsets([len(row) for row in rows])
        self._first, self._last, self._next_rank = np.array(
            [step for row in rows for step in row]
        ).T.copy()
        merges = [
            (ids[piece[:split]] * self._width + ids[piece[split:]], rank)
            for piece, rank in ranks.items()
            for split in range(1, len(piece))
            if piece[:split] in ids and piece[split:] in ids
        ]
        self._merges, self._merge_ranks = np.array(
            [*sorted(merges), (self._width**2, NO_MERGE_RANK)]
        ).T.copy()
        # Direct-mapped cache: each slot stores 2 * pair key + result and is overwritten on collision.
        self._verdicts = np.full(1 << COMPATIBILITY_CACHE_BITS, -1, np.int64)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair_keys = left.astype(np.int64) * self._width + right
        slots = pair_keys * 0x9E3779B1 >> 20 & (1 << COMPATIBILITY_CACHE_BITS) - 1
        entries = self._verdicts.take(slots)
        misses = np.flatnonzero(entries >> 1 != pair_keys)
        if len(misses):
            new_keys, inverse = np.unique(pair_keys[misses], return_inverse=True)
            entries[misses] = self._verdicts[slots[misses]] = (
                2 * new_keys + self._stay_apart(new_keys)
            )[inverse]
        return (entries & 1).astype(bool)

    def _stay_apart(self, pair_keys: np.ndarray) -> np.ndarray:
        is_compatible = np.ones(len(pair_keys), bool)
        pending = np.arange(len(pair_keys))
        left, right = (
            self._starts[pieces] for pieces in np.divmod(pair_keys, self._width)
        )
        while len(pending):
            boundary_keys = self._last[left] * self._width + self._first[right]
            idx = np.searchsorted(self._merges, boundary_keys)
            boundary_rank = np.where(
                self._merges[idx] == boundary_keys,
                self._merge_ranks[idx],
                NO_MERGE_RANK,
            )
            left_rank = self._next_rank[left]
            right_rank = self._next_rank[right]
            # Among merges of equal rank, the leftmost is applied first.
            is_merged = (boundary_rank < left_rank) & (boundary_rank <= right_rank)
            is_compatible[pending[is_merged]] = False
            is_active = ~is_merged & (np.minimum(left_rank, right_rank) < NO_MERGE_RANK)
            left = (left + (left_rank <= right_rank))[is_active]
            right = (right + (left_rank > right_rank))[is_active]
            pending = pending[is_active]
        return is_compatible


class PrefixTable:
    """Encodes words with a BPE vocabulary in which the lowest-ranked adjacent pair merges first.

    Every character of a piece must itself be a piece. Unknown characters get the sentinel id `nothing`.
    """

    def __init__(self, ids: Mapping[str, int], ranks: Mapping[str, int]) -> None:
        self.nothing = max(ids.values()) + 1
        histories = {
            ids[piece]: steps
            for piece in ids
            if (steps := _merge_history(piece, ids, ranks))
        }
        reachable = {
            piece: piece_id for piece, piece_id in ids.items() if piece_id in histories
        }
        self._matches = _AhoCorasickAutomaton(reachable, self.nothing)
        self._compatible = _CompatibilityChecker(ids, ranks, histories, self.nothing)
        self._sizes = np.ones(self.nothing + 1, np.int64)
        self._sizes[list(ids.values())] = list(map(len, ids))
        self._joinable = np.zeros(1 << PAIR_HASH_BITS, bool)
        char_pairs = np.array(
            [(ord(a), ord(b)) for piece in ids for a, b in pairwise(piece)], np.uint32
        )
        self._joinable[_hash_char_pairs(*char_pairs.reshape(-1, 2).T)] = True

    def encode(self, words: Ragged) -> np.ndarray:
        """Return the id of the piece ending at each code point, or -1 where no piece ends."""
        # Split long words between characters that are never adjacent in any piece.
        code_points = words.values.astype(np.uint32, copy=False)
        segments, _ = split_before(
            words,
            ~self._joinable.take(
                _hash_char_pairs(np.roll(code_points, 1), code_points)
            ),
        )
        # Prepend a slot for each segment's empty prefix. Its sentinel id is compatible with every piece.
        padded = segments.prepend(0)
        table = np.full(len(padded.values), self.nothing, np.int32)
        self._fill(table, padded)
        return np.delete(
            self._read_backwards(table, padded.offsets), padded.offsets[:-1]
        )

    def _fill(self, table: np.ndarray, padded: Ragged) -> None:
        """Fill `table` with the last piece of each prefix, advancing all words one character per step."""
        positions = padded.offsets[:-1] + 1
        ends = padded.offsets[1:]
        states = np.zeros(len(padded), np.int64)
        while len(unfinished := np.flatnonzero(positions < ends)) >= SMALL_BATCH_WORDS:
            positions = positions[unfinished]
            ends = ends[unfinished]
            states = self._matches.step(states[unfinished], padded.values[positions])
            pending = positions
            pieces = self._matches.longest.take(states)
            while len(pending):
                table[pending] = pieces
                previous_pieces = table.take(pending - self._sizes.take(pieces))
                incompatible = np.flatnonzero(
                    ~self._compatible(previous_pieces, pieces)
                )
                pending = pending[incompatible]
                pieces = self._matches.shorter.take(pieces[incompatible])
            positions = positions + 1

        @lru_cache(1 << 16)
        def is_compatible(left: int, right: int) -> bool:
            return self._compatible(np.array([left]), np.array([right]))[0]

        for start, end, state in zip(
            positions[unfinished], ends[unfinished], states[unfinished]
        ):
            for pos in range(start, end):
                state = self._matches.step(state, padded.values[pos])
                piece = self._matches.longest[state]
                while not is_compatible(table[pos - self._sizes[piece]], piece):
                    piece = self._matches.shorter[piece]
                table[pos] = piece

    def _read_backwards(self, table: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        output_ids = np.full_like(table, -1)
        starts = offsets[:-1]
        positions = offsets[1:] - 1
        while len(unfinished := np.flatnonzero(positions > starts)):
            starts = starts[unfinished]
            positions = positions[unfinished]
            output_ids[positions] = pieces = table[positions]
            positions = positions - self._sizes.take(pieces)
        return output_ids
