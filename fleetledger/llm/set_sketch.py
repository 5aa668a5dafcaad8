"""SetSketch (Ertl, VLDB 2021): a compact, mergeable and locality-sensitive set sketch.

Each element generates a sequence of points with exponentially distributed spacings, and each point
is hashed to a register. A register stores its minimum point, quantized to an integer power of
``BASE``. The fraction of equal registers in two sketches approximates their Jaccard similarity.
"""

from __future__ import annotations

import numpy as np

from fleetledger.llm.arrays import GOLDEN_RATIO_64, mix64, parent_indices

REGISTERS = 128
# With these parameters, 16-bit registers are enough for sets of up to 10**18 elements.
BASE = 1.001
RATE = 20
_MAX_REGISTER_VALUE = 2**16 - 1

# A pair is pruned when its best estimate is e**10 times more likely than the threshold. For a
# pair exactly at the threshold, the false negative rate is about four in a million.
_LOG_LIKELIHOOD_MARGIN = 10.0


def sketch_sets(elements: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return one row of registers per set of 64-bit hashes. An empty set yields all zeros.

    An element stops generating points once they exceed the largest per-register minimum of its
    set, so a large set costs about one point per element rather than one per element and register.
    """
    min_points = np.full((len(offsets) - 1, REGISTERS), np.inf)
    set_ids = parent_indices(offsets)
    last_points = np.zeros(len(elements))
    num_draws = 0
    while len(elements):
        draws = np.arange(
            num_draws, max(num_draws + 1, 3 * num_draws // 2), dtype=np.uint64
        )
        hashes = mix64(elements + (draws[:, None] + 1) * GOLDEN_RATIO_64)
        points = -np.log(((hashes >> 11).view(np.int64) + 0.5) * 2.0**-53)
        for spacing in points:
            spacing += last_points
            last_points = spacing
        register_ids = set_ids * REGISTERS + (hashes.view(np.int64) & (REGISTERS - 1))
        np.minimum.at(min_points.reshape(-1), register_ids.ravel(), points.ravel())
        active = np.flatnonzero(last_points < min_points.max(axis=1)[set_ids])
        elements = elements[active]
        set_ids = set_ids[active]
        last_points = last_points[active]
        num_draws += len(draws)
    registers = np.floor(1 - np.log(min_points / (RATE * REGISTERS)) / np.log(BASE))
    return registers.clip(0, _MAX_REGISTER_VALUE).astype("<u2")


def merge_sketches(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the sketch of the union of two sets."""
    return np.maximum(left, right)


class JointEstimate:
    """Likelihood model of the Jaccard similarity for pairs of sets with known cardinalities.

    ``num_greater`` and ``num_less`` count the registers in which the first sketch is greater than
    and less than the second. With a base this close to 1, the probability that it is greater equals
    the fraction of the union that belongs only to the first set.
    """

    def __init__(
        self,
        num_greater: np.ndarray,
        num_less: np.ndarray,
        size_a: np.ndarray,
        size_b: np.ndarray,
    ):
        self._counts = (num_greater, num_less, REGISTERS - num_greater - num_less)
        self._first = size_a / (size_a + size_b)
        self._second = 1 - self._first

    def log_likelihood(self, similarity: np.ndarray | float) -> np.ndarray:
        """Return the log-likelihood of ``similarity`` given the register counts."""
        p_greater = self._first - self._second * similarity
        p_less = self._second - self._first * similarity
        return sum(
            count * np.log(np.maximum(probability, 1e-12))
            for count, probability in zip(self._counts, (p_greater, p_less, similarity))
        )

    def likeliest(self) -> np.ndarray:
        """Return the maximum likelihood estimate of the similarity."""
        greater, less, equal = self._counts
        term_a = self._first**2 * (equal + less)
        term_b = self._second**2 * (equal + greater)
        product = self._first * self._second
        sqrt_discriminant = np.sqrt(
            (term_a - term_b) ** 2 + 4 * product**2 * greater * less
        )
        return (term_a + term_b - sqrt_discriminant) / (2 * REGISTERS * product)

    def may_reach(self, threshold: float) -> np.ndarray:
        """Return a mask of the pairs whose sizes and registers do not rule out ``threshold``."""
        mle = self.likeliest()
        log_ratio = self.log_likelihood(mle) - self.log_likelihood(
            np.maximum(mle, threshold)
        )
        upper_bound = np.minimum(self._first, self._second) / np.maximum(
            self._first, self._second
        )
        return (upper_bound >= threshold - 1e-9) & (log_ratio <= _LOG_LIKELIHOOD_MARGIN)
