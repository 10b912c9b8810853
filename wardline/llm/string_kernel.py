"""Gap-weighted subsequence kernel (Lodhi et al., JMLR 2002) between text spans and a set of landmarks.

Two spans are similar if they share character subsequences, including spaces. A subsequence's weight decays
with each character it skips, so an inserted character weakens a match without breaking it.

A weighted sum of kernel values against the landmarks reduces to a sum of weights over a span's subsequences.
It can therefore be computed for all overlapping spans of a text at once, by traversing a trie of the
landmarks' subsequences from every position, at a cost independent of the number of landmarks.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import combinations

import numpy as np

from wardline.llm.batches import lengths_to_offsets, concat_ranges

# Separator between texts. It never occurs in a landmark, so subsequences containing it have no weight.
PADDING = "\0"

# Weights are summed as integer multiples of this step, so a span's sum is independent of the preceding text.
_QUANTIZATION_STEP = 2.0**-22
_POSITIONS_AT_ONCE = 1 << 14


def to_code_points(text: str) -> np.ndarray:
    """Convert a string to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


@dataclass(frozen=True)
class SubsequenceKernel:
    """Compares spans of up to `span` characters by their subsequences of the given `lengths`.

    Each skipped character multiplies a subsequence's weight by `decay`. At most `max_gaps` characters are
    skipped; None removes the limit, which gives the full kernel but is many times slower.
    """

    span: int = 18
    lengths: tuple[int, ...] = (4, 5)
    decay: float = 0.8
    max_gaps: int | None = 2

    def gaps(self, length: int) -> range:
        """Return the allowed numbers of skipped characters for a subsequence of `length`."""
        return range(
            min(
                self.span - length,
                self.span if self.max_gaps is None else self.max_gaps,
            )
            + 1
        )

    def features(self, span: str) -> dict[str, float]:
        """Return the weight of each subsequence of a span."""
        weights = defaultdict(float)
        for length in self.lengths:
            for offsets in combinations(
                range(1, length + self.gaps(length)[-1]), length - 1
            ):
                weight = self.decay ** (offsets[-1] - len(offsets))
                for subsequence in map(
                    "".join, zip(span, *(span[offset:] for offset in offsets))
                ):
                    weights[subsequence] += weight
        return weights


class SubsequenceTrie:
    """A trie of subsequences stored as a transition table. Each subsequence is identified by its final edge."""

    def __init__(self, subsequences: Sequence[str], kernel: SubsequenceKernel):
        self.kernel = kernel
        char_ids = {
            char: char_id
            for char_id, char in enumerate(sorted({*"".join(subsequences)}), 1)
        }
        self.symbols = np.zeros(max(map(ord, char_ids), default=0) + 2, np.intp)
        self.symbols[list(map(ord, char_ids))] = list(char_ids.values())
        # A state is the offset of its row in the table. Row 0 is the dead state and row 1 is the root.
        self.root = width = len(char_ids) + 1
        prefixes = {"": None} | dict.fromkeys(
            subseq[:size]
            for size in range(max(kernel.lengths))
            for subseq in subsequences
        )
        states = {prefix: row * width for row, prefix in enumerate(prefixes, 1)}
        self.table = np.zeros((len(states) + 1) * width, np.int32)
        for prefix in filter(None, states):
            self.table[states[prefix[:-1]] + char_ids[prefix[-1]]] = states[prefix]
        self.edges = np.array(
            [states[subseq[:-1]] + char_ids[subseq[-1]] for subseq in subsequences],
            np.intp,
        )

    def walk(
        self, text: np.ndarray, num_starts: int
    ) -> Iterator[tuple[int, int, np.ndarray]]:
        """Yield each gap pattern's extent, gap count and final edges from the first `num_starts` positions."""
        symbols = np.zeros(num_starts + self.kernel.span, np.intp)
        symbols[: len(text)] = self.symbols.take(text[: len(symbols)], mode="clip")
        return self._extend(
            symbols, self.table.take(self.root + symbols[:num_starts]), 2, 0
        )

    def _extend(
        self, symbols: np.ndarray, states: np.ndarray, length: int, gaps: int
    ) -> Iterator[tuple[int, int, np.ndarray]]:
        # A recursive closure would create a reference cycle, keeping the trie and text alive until garbage collection.
        for total_gaps in self.kernel.gaps(length)[gaps:]:
            edges = states + symbols[length + total_gaps - 1 :][: len(states)]
            if length in self.kernel.lengths:
                yield length + total_gaps, total_gaps, edges
            if length < max(self.kernel.lengths):
                yield from self._extend(
                    symbols, self.table.take(edges), length + 1, total_gaps
                )


class SpanWeightAggregator:
    """Sums the given subsequence weights over every span of a text."""

    def __init__(self, weights: dict[str, float], kernel: SubsequenceKernel):
        self.trie = SubsequenceTrie(list(weights), kernel)
        self.span = kernel.span
        decays = kernel.decay ** np.array(kernel.gaps(min(kernel.lengths)))
        self.by_gaps = np.zeros((len(decays), len(self.trie.table)), np.int32)
        self.by_gaps[:, self.trie.edges] = np.rint(
            np.outer(decays, list(weights.values())) / _QUANTIZATION_STEP
        )

    def __call__(self, text: np.ndarray) -> np.ndarray:
        """Return the total weight of the span starting at each position.

        Uses prefix sums: the weight of subsequences ending by the span's end, minus those starting before its start.
        """
        sums = np.empty(len(text), np.float32)
        for offset in range(0, len(text), _POSITIONS_AT_ONCE):
            chunk_size = min(_POSITIONS_AT_ONCE, len(text) - offset)
            num_starts = chunk_size + self.span
            start_weights, end_weights = np.zeros((2, num_starts + self.span), np.int32)
            for extent, gaps, edges in self.trie.walk(
                text[offset : offset + num_starts + self.span], num_starts
            ):
                weights = self.by_gaps[gaps].take(edges)
                start_weights[1 : 1 + num_starts] += weights
                end_weights[extent : extent + num_starts] += weights
            sums[offset : offset + chunk_size] = (
                end_weights.cumsum()[self.span :][:chunk_size]
                - start_weights[:chunk_size].cumsum()
            ) * _QUANTIZATION_STEP
        return sums


class LandmarkIndex:
    """An inverted index from subsequences to landmark spans, so that only matching pairs are multiplied."""

    def __init__(self, spans: Sequence[str], kernel: SubsequenceKernel):
        self.spans = list(spans)
        self.definition = kernel
        subsequence_ids = {}
        entries = (
            (
                subsequence_ids.setdefault(subsequence, len(subsequence_ids)),
                landmark_id,
                weight,
            )
            for landmark_id, span in enumerate(self.spans)
            for subsequence, weight in kernel.features(span).items()
        )
        entries = np.fromiter(
            entries,
            [("subsequence", np.intp), ("landmark", np.intp), ("weight", float)],
        )
        self.entries = entries[np.argsort(entries["subsequence"], kind="stable")]
        self.subsequences = list(subsequence_ids)

    @cached_property
    def _index(self) -> tuple[SubsequenceTrie, np.ndarray]:
        """The trie and a lookup from each edge to the 1-based id of the subsequence ending there, or 0 if none."""
        trie = SubsequenceTrie(self.subsequences, self.definition)
        edge_to_id = np.zeros(len(trie.table), np.int32)
        edge_to_id[trie.edges] = np.arange(len(trie.edges)) + 1
        return trie, edge_to_id

    def kernel(self, spans: Sequence[str]) -> np.ndarray:
        """Compute the kernel matrix, with one row per span and one column per landmark."""
        (trie, edge_to_id), offsets = self._index, lengths_to_offsets(
            np.bincount(self.entries["subsequence"])
        )
        matrix = np.zeros((len(spans), len(self.spans)))
        stride = 2 * self.definition.span
        text = to_code_points("".join(span.ljust(stride, PADDING) for span in spans))
        for _, gaps, edges in trie.walk(text, len(text)):
            positions = np.flatnonzero(edge_to_id.take(edges))
            starts = offsets[edge_to_id[edges[positions]] - 1]
            stops = offsets[edge_to_id[edges[positions]]]
            entries = self.entries[concat_ranges(starts, stops - starts)]
            flat_indices = (
                np.repeat(positions // stride * len(self.spans), stops - starts)
                + entries["landmark"]
            )
            np.add.at(
                matrix.ravel(),
                flat_indices,
                entries["weight"] * self.definition.decay**gaps,
            )
        return matrix

    def whitening(self) -> np.ndarray:
        """Return the matrix mapping kernel rows to Nyström features, whose dot products approximate the kernel."""
        eigenvalues, eigenvectors = np.linalg.eigh(self.kernel(self.spans))
        return eigenvectors[:, eigenvalues > 1e-6] / np.sqrt(
            eigenvalues[eigenvalues > 1e-6]
        )

    def subsequence_weights(self, coefficients: np.ndarray) -> dict[str, float]:
        """Return each subsequence's contribution to the sum of landmark kernel values weighted by `coefficients`."""
        contributions = self.entries["weight"] * coefficients[self.entries["landmark"]]
        weights = np.bincount(self.entries["subsequence"], contributions)
        return dict(zip(self.subsequences, weights.tolist()))
