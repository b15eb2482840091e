"""One island of a grouping genetic algorithm for bin packing (Falkenauer, 1996).

A packing maps each item to a bin index. Genes are whole bins: an offspring inherits
well-filled bins from one parent, plus the other parent's bins that share no item with them.
"""

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator

import numpy as np

UNPACKED = _NO_ITEM = -1

# Per-offspring limits: bins injected from the donor, extra bins emptied by mutation, and the number
# of local search steps and swap candidates tried before the displaced items are repacked by best fit.
MAX_INJECTED_BINS = 8
MUTATED_BINS = 3
MAX_SWAP_STEPS = 4
MAX_SWAP_CANDIDATES = 48


def _singles_and_pairs(
    items: np.ndarray, first_indices: np.ndarray, second_indices: np.ndarray
) -> np.ndarray:
    singles = np.column_stack([items, np.full(len(items), _NO_ITEM)])
    return np.concatenate(
        [singles, np.column_stack([items[first_indices], items[second_indices]])]
    )


class Island:
    """Genetic operators for packings of one list of item sizes, with an independent random generator."""

    def __init__(
        self, sizes: np.ndarray, capacity: int, rng: np.random.Generator
    ) -> None:
        self.sizes = sizes.astype(np.int64)
        self.capacity = capacity
        self.random = rng
        self.fewest_bins = self._lower_bound()

    def _lower_bound(self) -> int:
        """Return the Martello-Toth L2 bound: an item of size k cannot share a bin with one above ``capacity - k``."""
        sorted_sizes = np.sort(self.sizes)
        prefix_sums = np.concatenate([[0], np.cumsum(sorted_sizes)])
        thresholds = np.append(sorted_sizes[2 * sorted_sizes <= self.capacity], 0)
        start = np.searchsorted(sorted_sizes, thresholds)
        stop = np.searchsorted(sorted_sizes, self.capacity - thresholds, "right")
        bounds = (
            len(sorted_sizes)
            - stop
            - (prefix_sums[start] - prefix_sums[stop]) // self.capacity
        )
        return int(max(bounds.max(), np.sum(2 * sorted_sizes > self.capacity), 1))

    def _loads(self, packing: np.ndarray) -> np.ndarray:
        is_packed = packing != UNPACKED
        return np.bincount(packing[is_packed], self.sizes[is_packed]).astype(np.int64)

    def cost(self, packing: np.ndarray) -> tuple[int, float]:
        """Return the cost to minimize: the bin count, with ties going to uneven loads, which are closer to freeing a bin."""
        fill_ratios = self._loads(packing) / self.capacity
        return len(fill_ratios), -float(np.sum(fill_ratios**2))

    def best_fit(self, packing: np.ndarray, items: np.ndarray) -> np.ndarray:
        """Assign each item in order to the fullest bin it fits in, then renumber the bins from 0."""
        loads = self._loads(packing)
        open_bins = np.flatnonzero((loads > 0) & (loads < self.capacity))
        bins_by_free_space = sorted(
            zip((self.capacity - loads[open_bins]).tolist(), open_bins.tolist())
        )
        n_bins = len(loads)
        assigned_bins = []
        for size in self.sizes[items].tolist():
            index = bisect_left(bins_by_free_space, (size,))
            if index < len(bins_by_free_space):
                free_space, bin_id = bins_by_free_space.pop(index)
            else:
                free_space = self.capacity
                bin_id = n_bins
                n_bins = n_bins + 1
            if free_space > size:
                insort(bins_by_free_space, (free_space - size, bin_id))
            assigned_bins.append(bin_id)
        packing[items] = assigned_bins
        return (np.cumsum(np.bincount(packing) > 0) - 1)[packing].astype(np.int32)

    def _repack(self, packing: np.ndarray, noise: float) -> np.ndarray:
        """Pack the unpacked items by best fit decreasing, sorting on sizes perturbed by ``noise``."""
        items = np.flatnonzero(packing == UNPACKED)
        noisy_sizes = self.sizes[items] * (
            1 + noise * self.random.standard_normal(len(items))
        )
        return self.best_fit(packing, items[np.argsort(-noisy_sizes, kind="stable")])

    def founder(self, noise: float) -> np.ndarray:
        """Build an initial packing. With zero noise this is plain best fit decreasing."""
        return self._repack(np.full(len(self.sizes), UNPACKED), noise)

    def founders(self, noise_levels: Iterable[float]) -> Iterator[np.ndarray]:
        """Yield the initial population, stopping early if a packing reaches the lower bound."""
        for packing in map(self.founder, noise_levels):
            yield packing
            if packing.max() < self.fewest_bins:
                return

    def _trade_up(self, packing: np.ndarray) -> bool:
        """Swap one or two displaced items for one or two packed items of smaller total size.

        This fills bins further and leaves items that are easier to place. Returns True if any swap was made.
        """
        free_space = self.capacity - self._loads(packing)
        sizes = np.append(self.sizes, 0)
        packed = self.random.permutation(np.flatnonzero(packing != UNPACKED))
        packed = packed[free_space[packing[packed]] > 0]
        packed = packed[np.argsort(packing[packed], kind="stable")]
        pair_starts = np.flatnonzero(packing[packed[:-1]] == packing[packed[1:]])
        outgoing = _singles_and_pairs(packed, pair_starts, pair_starts + 1)
        displaced = self.random.permutation(np.flatnonzero(packing == UNPACKED))[
            :MAX_SWAP_CANDIDATES
        ]
        incoming = _singles_and_pairs(displaced, *np.triu_indices(len(displaced), 1))

        incoming = incoming[np.argsort(sizes[incoming].sum(axis=1), kind="stable")]
        incoming_sizes = sizes[incoming].sum(axis=1)
        outgoing_sizes = sizes[outgoing].sum(axis=1)
        bin_ids = packing[outgoing[:, 0]]
        best_incoming = (
            np.searchsorted(
                incoming_sizes, outgoing_sizes + free_space[bin_ids], "right"
            )
            - 1
        )
        gain = np.where(
            best_incoming >= 0, incoming_sizes[best_incoming] - outgoing_sizes, 0
        )
        swaps = np.flatnonzero(gain > 0)
        changed_bins = set()
        for swap in swaps[
            np.argsort((free_space[bin_ids] - gain)[swaps], kind="stable")[
                :MAX_SWAP_CANDIDATES
            ]
        ]:
            old_items, new_items = (
                items[items != _NO_ITEM]
                for items in (outgoing[swap], incoming[best_incoming[swap]])
            )
            if bin_ids[swap] not in changed_bins and np.all(
                packing[new_items] == UNPACKED
            ):
                packing[new_items], packing[old_items] = bin_ids[swap], UNPACKED
                changed_bins.add(bin_ids[swap])
        return bool(changed_bins)

    def _by_waste(self, packing: np.ndarray) -> np.ndarray:
        """Return the bin indices in a randomized order, roughly from fullest to emptiest."""
        waste = self.capacity + 1 - self._loads(packing)
        return np.argsort(waste * self.random.random(len(waste)), kind="stable")

    def child(self, recipient: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Apply crossover: inject well-filled donor bins, empty the recipient bins that overlap them, and repack.

        As a mutation, some of the recipient's less-filled bins are emptied too.
        """
        donor_bins = self._by_waste(donor)
        recipient_bins = self._by_waste(recipient)
        well_filled = self.random.permutation(donor_bins[: len(donor_bins) // 2 + 1])
        is_injected = np.isin(
            donor, well_filled[: self.random.integers(1, MAX_INJECTED_BINS + 1)]
        )
        is_displaced = np.isin(
            recipient, [*recipient[is_injected], *recipient_bins[-MUTATED_BINS:]]
        )

        packing = np.where(
            is_injected,
            donor + len(recipient_bins),
            np.where(is_displaced, UNPACKED, recipient),
        )
        for _ in range(MAX_SWAP_STEPS):
            if not self._trade_up(packing):
                break
        return self._repack(packing, noise=self.random.random())

    def evolve(
        self, packings: Iterable[np.ndarray], size: int, births: int
    ) -> list[np.ndarray]:
        """Return the best ``size`` packings, best first, after ``births`` offspring or once one reaches the lower bound."""
        # Deduplicate packings by cost so that copies of the best one don't reduce population diversity.
        population = {
            self.cost(packing): packing
            for packing in sorted(packings, key=np.ndarray.tobytes)
        }
        for _ in range(births):
            ranked_costs = sorted(population)[:size]
            if ranked_costs[0][0] <= self.fewest_bins:
                break
            population = {cost: population[cost] for cost in ranked_costs}
            parent_ranks = self.random.integers(len(ranked_costs), size=(2, 2)).min(
                axis=1
            )
            child = self.child(
                *(population[ranked_costs[rank]] for rank in parent_ranks)
            )
            population[self.cost(child)] = child
        return [population[cost] for cost in sorted(population)[:size]]
