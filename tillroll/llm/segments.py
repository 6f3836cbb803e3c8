"""Index entries of several shingles each, for sets that must be very similar.

Two sets of at least the given similarity differ in few elements. Cut the
universe of shingles by hash into more segments than that, and the two sets
agree in at least one segment. So each set is indexed by the content of its
segments. How many segments there are depends on the size of the sets, in
bands. In some segments one difference may be allowed: they are also indexed
with each element left out, and then count twice. A cost model picks how many,
for each band.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np

from tillroll.llm.shingles import mixed

#: A false candidate costs about as much as so many index entries.
CANDIDATE_COST = 50.0
#: A set that must index its empty segments meets all others that do.
CROWD_COST = 10_000.0


@dataclass(frozen=True)
class Scheme:
    """How sets of one size band are indexed.

    ``blanks`` is the number of extra segments: a set with no more empty
    segments than that need not index them.
    """

    low: int
    high: int
    exact: int
    tolerant: int
    blanks: int


@lru_cache(maxsize=256)
def band_starts(percent: int, most: int) -> tuple[int, ...]:
    """First set size of each band; similar sets are in the same or in neighbouring bands."""
    starts, growth = [1], max(1.5, 100 / percent)
    while starts[-1] <= most:
        starts.append(int(starts[-1] * growth) + 1)
    return tuple(starts)


@lru_cache(maxsize=256)
def scheme(low: int, high: int, percent: int) -> Scheme:
    """The cheapest split for sets of ``low`` to ``high`` elements, as index entries and false candidates go."""
    differences = (100 - percent) * 2 * high // (100 + percent)
    size, best = (low + high) / 2, None
    for tolerant in {0, (differences + 1) // 4, (differences + 2) // 2}:
        for blanks in range(4 + differences // 8):
            exact = max(0, differences + 1 + blanks - 2 * tolerant)
            part = size / (exact + tolerant)
            chance = np.exp(-part)
            crowded = _more_than(blanks, chance * (exact + 2 * tolerant * (1 + part)))
            alike = 0.5**part
            cost = CROWD_COST * crowded + exact * (1 + CANDIDATE_COST * alike)
            cost += tolerant * (1 + part + CANDIDATE_COST * alike * (1 + 2 * part))
            if best is None or cost < best[0]:
                best = cost, Scheme(low, high, exact, tolerant, blanks)
    return best[1]


def _more_than(count: int, mean: float) -> float:
    """The chance of more than ``count`` rare events."""
    terms = np.cumprod([np.exp(-mean), *(mean / i for i in range(1, count + 1))])
    return max(0.0, 1 - terms.sum())


def segment_entries(elements: np.ndarray, percent: int) -> np.ndarray:
    """The entries of one set, in its own band and, if it can reach it, in the next one."""
    count = len(elements)
    if not count:
        return elements
    starts = band_starts(percent, 1 << (2 * count).bit_length())
    band = int(np.searchsorted(starts, count, "right")) - 1
    found = [_entries(elements, band, scheme(starts[band], starts[band + 1] - 1, percent))]
    if 100 * count >= percent * starts[band + 1]:
        found.append(_entries(elements, band + 1, scheme(starts[band + 1], starts[band + 2] - 1, percent)))
    return np.unique(np.concatenate(found))


def _entries(elements: np.ndarray, band: int, plan: Scheme) -> np.ndarray:
    segments = plan.exact + plan.tolerant
    place = ((elements >> np.uint64(32)) * np.uint64(segments) >> np.uint64(32)).astype(np.int64)
    values = mixed(elements + np.uint64(band))
    borders = np.searchsorted(place, np.arange(segments + 1))  # sorted elements are sorted by segment
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values)])
    content = sums[borders[1:]] - sums[borders[:-1]]
    sizes = np.diff(borders)
    names = mixed(np.arange(segments, dtype=np.uint64) + np.uint64(band << 32))
    tolerant = np.arange(segments) >= plan.exact
    blank = sizes <= tolerant
    kept = ~blank if (blank * (1 + tolerant)).sum() <= plan.blanks else np.ones(segments, bool)
    whole = mixed(content[kept] + names[kept])
    left_out = tolerant[place] & kept[place]
    return np.concatenate([whole, mixed(content[place[left_out]] - values[left_out] + names[place[left_out]])])
