"""The cube method of balanced sampling, for two constraints: the number of units and their total size.

In the flight phase, inclusion probabilities follow a random walk in the null space of the constraints
until they reach 0 or 1. This preserves both totals and each unit's expected inclusion. At most two
units remain undecided, and the landing phase rounds them. Large units are decided first, so that
only small ones need rounding.
"""

from itertools import product

import numpy as np

NUM_CONSTRAINTS = 2
TOLERANCE = 1e-11
# Each pass updates one triple per UNITS_PER_TRIPLE undecided units. The last TAIL_UNITS are decided one by one.
UNITS_PER_TRIPLE = 12
TAIL_UNITS = 64


def find_undecided(probabilities: np.ndarray) -> np.ndarray:
    """Return the indices of probabilities strictly between 0 and 1."""
    return np.flatnonzero((probabilities > 0) & (probabilities < 1))


def _triple_directions(sizes: np.ndarray) -> np.ndarray:
    """Return an update direction for each triple of units that preserves both totals."""
    directions = np.cross(sizes, np.ones(3))
    directions[~directions.any(axis=1)] = (1, -1, 0)
    return directions


def _first_unit_direction(probabilities: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Project an update of the first unit onto the null space. Units near 0 or 1 are adjusted least."""
    std_devs = np.sqrt(probabilities * (1 - probabilities))
    constraint_basis = np.linalg.qr(np.column_stack([std_devs, std_devs * sizes])).Q
    direction = -constraint_basis @ constraint_basis[0]
    direction[0] += 1
    return direction * std_devs


def _max_step_sizes(probabilities: np.ndarray, directions: np.ndarray) -> np.ndarray:
    slack = np.where(directions > 0, 1 - probabilities, probabilities)
    steps = np.divide(
        slack, abs(directions), out=np.full(slack.shape, np.inf), where=directions != 0
    )
    return steps.min(axis=1)


def _step(
    probabilities: np.ndarray, directions: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Randomly step each row along or against its direction until one of its probabilities reaches 0 or 1."""
    forward = _max_step_sizes(probabilities, directions)
    backward = _max_step_sizes(probabilities, -directions)
    # Choose each step with probability inversely proportional to its length, so the expected change is zero.
    steps = np.where(
        rng.random(len(forward)) * (forward + backward) < backward, forward, -backward
    )
    updated = probabilities + steps[:, None] * directions
    return np.where(
        abs(updated - updated.round()) < TOLERANCE, updated.round(), updated
    )


def run_flight_phase(
    probabilities: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Resolve inclusion probabilities to 0 or 1, leaving at most two undecided."""
    order = np.lexsort((rng.random(len(sizes)), -sizes))
    sorted_probs = probabilities[order].astype(np.float64)
    sizes = sizes[order]
    while len(units := find_undecided(sorted_probs)) > NUM_CONSTRAINTS:
        # Balance the largest unit against all remaining units, since two alone cannot offset it.
        direction = _first_unit_direction(sorted_probs[units], sizes[units])
        if can_step := direction[0] > TOLERANCE**0.5:
            sorted_probs[units] = _step(
                sorted_probs[None, units], direction[None], rng
            )[0]
            units = find_undecided(sorted_probs)
        # Update disjoint triples in one batch, each with two of the largest units and one of the smallest.
        num_triples = max(
            (len(units) - TAIL_UNITS) // UNITS_PER_TRIPLE, 0 if can_step else 1
        )
        triples = np.column_stack(
            [units[: 2 * num_triples].reshape(-1, 2), units[len(units) - num_triples :]]
        )
        sorted_probs[triples] = _step(
            sorted_probs[triples], _triple_directions(sizes[triples]), rng
        )
    return sorted_probs[np.argsort(order)]


def run_landing_phase(probabilities: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Round the undecided units to minimise the total size error, breaking ties by unit count error."""
    units, probabilities = find_undecided(probabilities), probabilities.copy()

    def compute_imbalance(outcome: tuple[int, ...]) -> tuple[float, float]:
        delta = np.array(outcome) - probabilities[units]
        return abs(delta @ sizes[units]), abs(delta.sum())

    probabilities[units] = min(
        product((0, 1), repeat=len(units)), key=compute_imbalance
    )
    return probabilities
