"""Block-wise top-k vector scan with early pruning on partial distances.

A candidate x beats a query's current k-th score t if and only if |q - x|^2 < |q|^2 + |x|^2 - 2t. After
a random rotation, the fraction of that squared distance in the first m of D dimensions follows
Beta(m/2, (D-m)/2), regardless of the data. A candidate whose partial distance is improbably large
under that distribution is pruned without reading its remaining dimensions.
"""

import numpy as np

from tenura.llm.vectors import top_k_per_query

PAIR_BATCH_SIZE = 1 << 16
ROUNDING_TOLERANCE = 1e-9


def compute_pruning_bounds(num_dims: int, block: int, num_std: float) -> np.ndarray:
    """Return upper confidence bounds on the fraction of squared distance accumulated after each block."""
    fraction = (
        np.minimum(np.arange(block, num_dims + block, block), num_dims) / num_dims
    )
    return np.minimum(
        fraction + num_std * np.sqrt(fraction * (1 - fraction) / (num_dims / 2 + 1)), 1
    )


class BlockedVectors:
    """Original vectors, their rotated column blocks, and cumulative squared norms per block."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, rotation: np.ndarray, block: int
    ) -> None:
        self.ids, self.vectors = ids, vectors
        self.blocks = [
            vectors @ part
            for part in np.hsplit(rotation, range(block, len(rotation), block))
        ]
        self.squares = np.cumsum(
            [np.einsum("ij,ij->i", part, part) for part in self.blocks], axis=0
        )


class TopKScan:
    """Running top-k results for a batch of queries. Candidates must be sorted by id."""

    def __init__(
        self,
        queries: BlockedVectors,
        candidates: BlockedVectors,
        bounds: np.ndarray,
        k: int,
    ) -> None:
        self._queries = queries
        self._candidates = candidates
        self._shares = bounds
        self._k = k
        self._floors = np.full(len(queries.ids), -np.inf)
        self._hits = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        self._unranked = 0
        self.blocks_read = 0

    def probe(self, query_idx: np.ndarray, cand_idx: np.ndarray) -> None:
        """Scan the given candidates for the given queries and accumulate the hits."""
        for cand_batch in np.array_split(cand_idx, -(-len(cand_idx) // (8 * self._k))):
            batch_size = max(1, PAIR_BATCH_SIZE // len(cand_batch))
            for start in range(0, len(query_idx), batch_size):
                self._offer(
                    *self._survivors(query_idx[start : start + batch_size], cand_batch)
                )
                if self._unranked > self._k * len(self._floors) // 2:
                    self.ranking()

    def ranking(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the top-k (query indices, candidate indices, scores) and update the pruning thresholds."""
        query_idx, cand_idx, scores = map(np.concatenate, zip(*self._hits))
        top_k = top_k_per_query(query_idx, cand_idx, scores, self._k)
        query_idx = query_idx[top_k]
        cand_idx = cand_idx[top_k]
        scores = scores[top_k]
        counts = np.bincount(query_idx, minlength=len(self._floors))
        self._floors[counts == self._k] = scores[
            np.cumsum(counts)[counts == self._k] - 1
        ]
        self._hits, self._unranked = [(query_idx, cand_idx, scores)], 0
        return self._hits[0]

    def _survivors(
        self, query_idx: np.ndarray, cand_idx: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        queries = self._queries
        candidates = self._candidates
        limit = np.add.outer(
            queries.squares[-1, query_idx], candidates.squares[-1, cand_idx]
        ) * (1 + ROUNDING_TOLERANCE)
        limit -= 2 * self._floors[query_idx, None]
        products = queries.blocks[0][query_idx] @ candidates.blocks[0][cand_idx].T
        sq_norms = np.add.outer(
            queries.squares[0, query_idx], candidates.squares[0, cand_idx]
        )
        self.blocks_read += products.size
        active = np.flatnonzero(sq_norms - 2 * products <= limit * self._shares[0])
        query_idx = query_idx[active // len(cand_idx)]
        cand_idx = cand_idx[active % len(cand_idx)]
        for block, bound in enumerate(self._shares[1:], 1):
            self.blocks_read += len(active)
            left = queries.blocks[block].take(query_idx, axis=0)
            right = candidates.blocks[block].take(cand_idx, axis=0)
            products = products.take(active) + np.einsum("ij,ij->i", left, right)
            limit = limit.take(active)
            sq_norms = queries.squares[block].take(query_idx) + candidates.squares[
                block
            ].take(cand_idx)
            active = np.flatnonzero(sq_norms - 2 * products <= limit * bound)
            query_idx = query_idx.take(active)
            cand_idx = cand_idx.take(active)
        return query_idx, cand_idx

    def _offer(self, query_idx: np.ndarray, cand_idx: np.ndarray) -> None:
        # Sum left to right so identical vectors get identical scores regardless of batching.
        scores = np.cumsum(
            self._queries.vectors[query_idx] * self._candidates.vectors[cand_idx],
            axis=1,
        )[:, -1]
        is_hit = (scores >= self._floors[query_idx]) & (
            self._queries.ids[query_idx] != self._candidates.ids[cand_idx]
        )
        self._hits.append((query_idx[is_hit], cand_idx[is_hit], scores[is_hit]))
        self._unranked += np.count_nonzero(is_hit)
