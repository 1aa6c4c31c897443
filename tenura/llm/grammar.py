"""Re-Pair grammar compression of id sequences, with random-access decoding.

Each pass counts all adjacent pairs and replaces the most frequent ones with new symbols. Replacing
many pairs per pass keeps the work vectorized. When two occurrences overlap, the more frequent pair
takes priority, as it would with sequential replacement.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from tenura.llm.ragged import lengths_to_offsets, run_offsets

MAX_UINT16_SYMBOLS = 1 << 16
INITIAL_RULE_QUOTA = 1 << 10
MAX_RULE_QUOTA = 1 << 14
# A rule takes as much storage as four symbols, so replacing rarer pairs saves no space.
MIN_PAIR_COUNT = 5
HASH_BITS = 20
# Sentinel for a hash slot shared by multiple selected pairs.
COLLISION_MARKER = 0xFFFF


@dataclass(frozen=True)
class Grammar:
    """A compressed sequence in which symbol `s` maps to the id `terminals[s]` or to a two-symbol rule.

    Rules are numbered after the terminals. `lengths` holds the number of ids each rule expands to.
    """

    terminals: np.ndarray
    rules: np.ndarray
    lengths: np.ndarray
    sequence: np.ndarray

    @cached_property
    def _spans(self) -> np.ndarray:
        return np.concatenate([np.ones(len(self.terminals), np.int64), self.lengths])

    @cached_property
    def _starts(self) -> np.ndarray:
        return lengths_to_offsets(self._spans.take(self.sequence))

    def stored_bytes(self) -> int:
        """Return the total size of the grammar's arrays in bytes."""
        return (
            self.terminals.nbytes
            + self.rules.nbytes
            + self.lengths.nbytes
            + self.sequence.nbytes
        )

    def expand(self, start: int, stop: int) -> np.ndarray:
        """Decode the ids at positions [start, stop), expanding only the symbols that overlap the range."""
        first = np.searchsorted(self._starts, start, "right") - 1
        end = max(first, np.searchsorted(self._starts, stop))
        base_offset = self._starts[first]
        num_terminals = len(self.terminals)
        symbols = self.sequence[first:end]
        positions = self._starts[first:end] - base_offset
        decoded = np.empty(self._starts[end] - base_offset, self.sequence.dtype)
        while len(symbols):
            decoded[positions] = symbols
            nonterminal_idx = np.flatnonzero(symbols >= num_terminals)
            children = self.rules.take(
                symbols.take(nonterminal_idx) - num_terminals, axis=0
            )
            symbols = children.T.ravel()
            positions = positions.take(nonterminal_idx)
            positions = np.concatenate(
                [positions, positions + self._spans.take(children[:, 0])]
            )
        return self.terminals.take(decoded[start - base_offset : stop - base_offset])


def _pack_pairs(sequence: np.ndarray) -> np.ndarray:
    """Pack each adjacent pair into a double-width integer, with the left symbol in the low bits."""
    wide = sequence.astype(f"<u{2 * sequence.itemsize}")
    return wide[:-1] | wide[1:] << 8 * sequence.itemsize


def _hash_pairs(pairs: np.ndarray) -> np.ndarray:
    bits = 8 * pairs.itemsize
    return pairs * pairs.dtype.type(0x9E3779B97F4A7C15 >> 64 - bits) >> bits - HASH_BITS


def _find_frequent_pairs(pairs: np.ndarray, quota: int) -> np.ndarray:
    """Return the top `quota` pairs occurring at least `MIN_PAIR_COUNT` times, most frequent last."""
    sorted_pairs = np.sort(pairs)
    offsets = run_offsets(sorted_pairs)
    counts = np.diff(offsets)
    frequent_idx = np.flatnonzero(counts >= MIN_PAIR_COUNT)
    candidates = sorted_pairs[offsets[frequent_idx]]
    # Break ties by hash. Ordering by value would compress a run of ascending ids from one end only.
    return candidates[
        np.argsort(
            counts[frequent_idx] << HASH_BITS | _hash_pairs(candidates).astype(int)
        )[-quota:]
    ]


def _look_up_priorities(pairs: np.ndarray, selected: np.ndarray) -> np.ndarray:
    """Return each pair's one-based position in `selected`, or 0 if absent."""
    table = np.zeros(1 << HASH_BITS, np.uint16)
    ranks = np.arange(1, len(selected) + 1)
    table[_hash_pairs(selected)] = ranks
    table[_hash_pairs(selected)[table[_hash_pairs(selected)] != ranks]] = (
        COLLISION_MARKER
    )
    priority = table.take(_hash_pairs(pairs))
    collisions = np.flatnonzero(priority == COLLISION_MARKER)
    order = np.argsort(selected)
    priority[collisions] = (
        order.take(np.searchsorted(selected[order], pairs[collisions]), mode="clip") + 1
    )
    priority *= np.concatenate([selected[:1], selected]).take(priority) == pairs
    return priority


def _find_non_overlapping_pairs(priority: np.ndarray) -> np.ndarray:
    """Return the positions of non-overlapping selected pairs, resolving overlaps by priority."""
    accepted = np.zeros(len(priority) + 2, bool)
    padded = np.pad(priority, 1)
    candidates = padded[1:-1]
    # In a run of identical symbols, keep only every other pair.
    if len(repeats := np.flatnonzero((candidates == padded[:-2]) & (candidates > 0))):
        runs = run_offsets(repeats - np.arange(len(repeats)))
        candidates[
            repeats[(repeats - np.repeat(repeats[runs[:-1]], np.diff(runs))) % 2 == 0]
        ] = 0
    for _ in range(2):
        accepted[1:-1] |= (candidates > padded[:-2]) & (candidates > padded[2:])
        candidates *= ~(accepted[:-2] | accepted[2:])
    return np.flatnonzero(accepted[1:-1])


class _SymbolSequence:
    """A mutable symbol sequence whose working set holds only the spans that can still change.

    `joined` marks whether each active symbol is adjacent to the next active one.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        self._all = symbols.copy()
        self._remaining = np.ones(len(symbols), bool)
        self.symbols = symbols
        self.joined = np.ones(len(symbols), bool)
        self._places = np.arange(len(symbols), dtype=np.int32)

    def replace(self, positions: np.ndarray, symbols: np.ndarray) -> None:
        """Replace the pairs at `positions` with `symbols` and drop isolated symbols from the working set."""
        self.symbols[positions] = self._all[self._places.take(positions)] = symbols
        self._remaining[self._places.take(positions + 1)] = False
        is_active = self.joined | np.roll(self.joined, 1)
        is_active[positions + 1] = False
        self.joined[positions] = self.joined.take(positions + 1)
        active_idx = np.flatnonzero(is_active)
        self.symbols, self.joined = self.symbols.take(active_idx), self.joined.take(
            active_idx
        )
        self._places = self._places.take(active_idx)

    def whole(self) -> np.ndarray:
        """Return the full sequence in order, including inactive symbols."""
        return self._all.compress(self._remaining)


def _extend_grammar(grammar: Grammar, dtype: str) -> Grammar:
    """Cast the symbols to `dtype` and add rules until no frequent pairs or unused symbols remain."""
    terminals = grammar.terminals
    max_symbols = np.iinfo(dtype).max + 1
    sequence = _SymbolSequence(grammar.sequence.astype(dtype))
    quota = INITIAL_RULE_QUOTA
    rules = [grammar.rules.astype(dtype)]
    spans = np.append(np.ones(len(terminals), "<u4"), grammar.lengths)

    while quota := min(quota, max_symbols - len(spans)):
        pairs = _pack_pairs(sequence.symbols)
        joined = sequence.joined[:-1]
        selected = _find_frequent_pairs(pairs[joined], quota)
        if len(selected) == 0:
            break
        priority = _look_up_priorities(pairs, selected) * joined
        if len(selected) < quota:
            # All other pairs are too rare for a rule, as is any longer phrase containing them.
            joined &= priority > 0
        positions = _find_non_overlapping_pairs(priority)
        pair_idx = priority.take(positions) - 1
        is_used = np.bincount(pair_idx, minlength=len(selected)) > 0
        sequence.replace(
            positions,
            (len(spans) - 1 + np.cumsum(is_used)).astype(dtype).take(pair_idx),
        )
        rules.append(selected[is_used].view(dtype).reshape(-1, 2))
        spans = np.concatenate([spans, spans[rules[-1]].sum(axis=1, dtype="<u4")])
        quota = min(3 * quota, MAX_RULE_QUOTA)
    return Grammar(
        terminals, np.concatenate(rules), spans[len(terminals) :], sequence.whole()
    )


def compress(ids: np.ndarray) -> Grammar:
    """Compress a sequence of ids into a grammar.

    If the 16-bit symbols are exhausted, compression runs to completion with 32-bit symbols. That
    doubles the storage per symbol, so the smaller of the two grammars is returned.
    """
    terminals = np.flatnonzero(np.bincount(ids)).astype("<u4")
    id_to_symbol = np.zeros(ids.max(initial=0) + 1, "<u4")
    id_to_symbol[terminals] = np.arange(len(terminals))
    uncompressed = Grammar(
        terminals, np.zeros((0, 2), "<u4"), np.zeros(0, "<u4"), id_to_symbol.take(ids)
    )
    if len(terminals) > MAX_UINT16_SYMBOLS:
        return _extend_grammar(uncompressed, "<u4")
    uint16_grammar = _extend_grammar(uncompressed, "<u2")
    if len(terminals) + len(uint16_grammar.rules) < MAX_UINT16_SYMBOLS:
        return uint16_grammar
    return min(
        uint16_grammar, _extend_grammar(uint16_grammar, "<u4"), key=Grammar.stored_bytes
    )
