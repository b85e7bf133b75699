"""Balanced sampling by the cube method (Deville and Tillé, Biometrika 2004), for one block of units.

The sample is balanced on two totals: the number of units, and the sum of their sizes.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Sequence
from itertools import product
from random import Random

import numpy as np

# This many units give the landing phase 256 candidate outcomes, enough to match a target total almost exactly.
_MAX_LANDING_UNITS = 8

# Maximum relative error in total size after landing. Above it, an oversized unit is fixed and sampling is retried.
_BALANCE_TOLERANCE = 0.005

_TOLERANCE = 1e-11


def fly(
    chances: Sequence[float], sizes: Sequence[int], random: Random, leave: int = 2
) -> list[float]:
    """Run the flight phase: move inclusion probabilities to 0 or 1 until at most ``leave`` remain fractional.

    Both totals and each unit's expected value are preserved. Any three units have a direction that changes neither
    total. Each step moves randomly forward or backward along it until a probability reaches 0 or 1. It uses the two
    largest undecided units and the smallest, so the remaining units are medium-sized and add little rounding error.
    """
    chances = list(chances)
    undecided = deque(
        sorted(
            (unit for unit, prob in enumerate(chances) if 0 < prob < 1),
            key=sizes.__getitem__,
        )
    )
    while len(undecided) > leave:
        largest, second_largest, smallest = units = (
            undecided.pop(),
            undecided.pop(),
            undecided.popleft(),
        )
        a, b, c = (sizes[unit] for unit in units)
        direction = (b - c, c - a, a - b) if a != c else (1, -1, 0)
        unit_coeffs = [(unit, coeff) for unit, coeff in zip(units, direction) if coeff]
        max_forward = min(
            ((coeff > 0) - chances[unit]) / coeff for unit, coeff in unit_coeffs
        )
        max_backward = min(
            (chances[unit] - (coeff < 0)) / coeff for unit, coeff in unit_coeffs
        )
        step = (
            max_forward
            if random.random() * (max_forward + max_backward) < max_backward
            else -max_backward
        )
        for unit, coeff in unit_coeffs:
            new_prob = chances[unit] + step * coeff
            chances[unit] = (
                new_prob
                if _TOLERANCE < new_prob < 1 - _TOLERANCE
                else float(round(new_prob))
            )
        undecided.extend(
            unit for unit in (second_largest, largest) if 0 < chances[unit] < 1
        )
        if 0 < chances[smallest] < 1:
            undecided.appendleft(smallest)
    return chances


def run_landing_phase(chances: Sequence[float], sizes: Sequence[int]) -> list[float]:
    """Round the fractional probabilities left by the flight phase, using exhaustive search.

    Minimizes the error in total size while keeping the error in unit count below two.
    """
    rounded = np.array(chances)
    undecided = np.flatnonzero((rounded > 0) & (rounded < 1))
    outcomes = np.array(list(product((0.0, 1.0), repeat=len(undecided))))
    errors = outcomes - rounded[undecided]
    count_errors = np.abs(errors.sum(axis=1))
    size_errors = np.abs(errors @ np.array(sizes)[undecided])
    rounded[undecided] = outcomes[
        np.lexsort((count_errors, size_errors, count_errors >= 2))[0]
    ]
    return rounded.tolist()


def draw(chances: Sequence[float], sizes: Sequence[int], random: Random) -> list[float]:
    """Draw a balanced sample using the flight and landing phases. Returns a 0/1 inclusion indicator per unit.

    A unit can be too large for the other landing units to offset its rounding error. It is then fixed at its rounded
    value, the other probabilities are adjusted to restore the total size, and sampling is retried. The sample with
    the smallest error in total size is returned.
    """
    chances = np.array(chances)
    weights = np.array(sizes)
    target_size, candidates = chances @ weights, []
    for _ in range(_MAX_LANDING_UNITS):
        flight_probs = fly(chances.tolist(), sizes, random, _MAX_LANDING_UNITS)
        sample = run_landing_phase(flight_probs, sizes)
        candidates.append((abs(sample @ weights - target_size), sample))
        if (
            candidates[-1][0] <= _BALANCE_TOLERANCE * target_size
            or flight_probs == sample
        ):
            break
        oversized_unit = np.argmax(np.not_equal(flight_probs, sample) * weights)
        chances[oversized_unit] = sample[oversized_unit]
        undecided = (chances > 0) & (chances < 1)
        chances = np.clip(
            chances
            + undecided
            * (target_size - chances @ weights)
            / max(undecided @ weights, 1),
            0,
            1,
        )
    return min(candidates)[1]
