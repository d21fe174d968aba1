"""Per-shard FM-index with matching statistics (Ohlebusch, Gog and Kügel, 2010).

The index stores neither the text nor its suffix array. It keeps the Burrows-Wheeler transform and each
suffix's document id as bit-packed wavelet trees, plus the longest common prefix (LCP) array used to
shorten matches. All operations are vectorized, so query texts are matched against a shard in lockstep.
"""

import numpy as np

SEPARATOR = 0


class BitVector:
    """Packed bit vector that answers rank queries with a single memory access.

    Each 64-bit word stores 32 data bits in its low half and the number of preceding set bits in its high half.
    """

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(
            np.pad(bits, (0, 32 - len(bits) % 32)), bitorder="little"
        ).view("<u4")
        ones_before = np.cumulative_sum(
            np.bitwise_count(packed), dtype=np.int64, include_initial=True
        )
        self._words = ones_before[:-1] << 32 | packed
        self.zeros = len(bits) - ones_before[-1]

    def rank(self, positions: np.ndarray) -> np.ndarray:
        words = self._words.take(positions >> 5)
        return (words >> 32) + np.bitwise_count(
            (words & (1 << (positions & 31)) - 1).view(np.uint64)
        )


class WaveletTree:
    """Integer sequence stored as one bit vector per tree level (Claude, Navarro and Ordóñez, 2015).

    Intervals are passed as a two-row array of starts and ends. Child selection is branchless because the
    direction is effectively random, so a branch would be mispredicted half the time.
    """

    def __init__(self, values: np.ndarray):
        self._levels = []
        for bit in reversed(range(int(values.max()).bit_length())):
            is_set = (values >> bit & 1).astype(bool)
            self._levels.append((bit, BitVector(is_set)))
            values = np.concatenate([values.compress(~is_set), values.compress(is_set)])

    def descend(self, values: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Map each position to its value's leaf, returning the leaf offset plus the value's rank at that position."""
        for bit, level in self._levels:
            ones = level.rank(positions)
            left, right = positions - ones, level.zeros + ones
            positions = left + (values >> bit & 1) * (right - left)
        return positions

    def minimum(self, intervals: np.ndarray) -> np.ndarray:
        """Return the minimum value in each non-empty interval."""
        min_values = np.zeros(intervals.shape[1], np.int64)
        for _, level in self._levels:
            ones = level.rank(intervals)
            left, right = intervals - ones, level.zeros + ones
            only_ones = (left[0] == left[1]).astype(np.int64)
            intervals = left + only_ones * (right - left)
            min_values = min_values * 2 + only_ones
        return min_values


class FMIndex:
    """FM-index over texts concatenated in `symbols` (numbered from 1), with their `lengths` and zero-based `doc_ids`."""

    def __init__(self, symbols: np.ndarray, lengths: np.ndarray, doc_ids: np.ndarray):
        text = np.insert(symbols, np.cumsum(lengths), SEPARATOR)
        suffixes = _build_suffix_array(text)
        self._size = len(text)
        self._transform = WaveletTree(text[suffixes - 1])
        self._owners = WaveletTree(
            np.repeat(doc_ids.astype(np.int32), lengths + 1)[suffixes]
        )

        counts = np.bincount(text)
        alphabet = np.arange(len(counts))
        self._leaf_to_row = (
            np.cumsum(counts)
            - counts
            - self._transform.descend(alphabet, np.zeros_like(alphabet))
        )
        self._shared = _compute_lcp_array(text, suffixes)
        self._enclosing = np.stack(
            [
                _previous_smaller_indices(self._shared),
                self._size - _previous_smaller_indices(self._shared[::-1])[::-1],
            ]
        )

    def matching_statistics(
        self, symbols: np.ndarray, lengths: np.ndarray, query_doc_ids: np.ndarray
    ) -> np.ndarray:
        """Return the length of the longest match within one indexed text, starting at each query position.

        A query only matches indexed texts whose document id is below its entry in `query_doc_ids`. Uses backward
        search: each step extends the match by the preceding symbol or falls back to the parent LCP interval.
        """
        statistics = np.zeros(len(symbols), np.int32)
        symbols = np.where(symbols < len(self._leaf_to_row), symbols, SEPARATOR)
        pos = np.cumsum(lengths) - 1
        starts = pos + 1 - lengths
        match_len = np.zeros(len(lengths), np.int32)
        intervals = np.repeat([[0], [self._size]], len(lengths), axis=1)
        while (active := pos >= starts).any():
            pos = pos[active]
            starts = starts[active]
            match_len = match_len[active]
            query_doc_ids = query_doc_ids[active]
            symbol = symbols[pos].astype(np.int64)
            intervals = intervals.compress(active, axis=1)
            extended = (
                self._transform.descend(symbol, intervals) + self._leaf_to_row[symbol]
            )
            found = (extended[0] < extended[1]) & (symbol != SEPARATOR)
            found[found] = (
                self._owners.minimum(extended.compress(found, axis=1))
                < query_doc_ids[found]
            )

            boundary = np.where(
                self._shared[intervals[0]] >= self._shared[intervals[1]], *intervals
            )
            should_advance = found | (match_len == 0)
            intervals = np.where(
                found, extended, self._enclosing.take(boundary, axis=1)
            )
            match_len = np.where(
                found, match_len + 1, np.maximum(self._shared[boundary], 0)
            )
            statistics[pos] = match_len
            pos = pos - should_advance
        return statistics


def _build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only the suffixes that are still tied.

    Each separator gets a unique sort key, so comparisons never cross a text boundary.
    """
    is_separator = text == SEPARATOR
    keys = np.where(is_separator, np.cumsum(is_separator), text + is_separator.sum())
    prefix_len = 1
    suffixes = np.arange(len(text))
    ranks = np.empty(len(text), np.int64)
    tied = np.arange(len(text))
    while len(tied):
        order = np.argsort(keys)
        suffixes[tied] = suffixes[tied[order]]
        is_boundary = np.diff(keys[order], prepend=-1, append=-1) != 0
        ranks[suffixes[tied]] = np.maximum.accumulate(tied * is_boundary[:-1])
        tied = tied[~(is_boundary[:-1] & is_boundary[1:])]
        keys = ranks[suffixes[tied]] * len(text) + ranks[suffixes[tied] + prefix_len]
        prefix_len = prefix_len * 2
    return suffixes


def _compute_lcp_array(text: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Compute the LCP length of each sorted suffix and its predecessor, with -1 sentinels at both ends."""
    lcp = np.zeros(len(text) + 1, np.int32)
    lcp[[0, -1]] = -1
    rows = np.arange(1, len(text))
    prev_pos = suffixes[:-1]
    curr_pos = suffixes[1:]
    while len(rows):
        is_match = (text[prev_pos] == text[curr_pos]) & (text[prev_pos] != SEPARATOR)
        rows = rows[is_match]
        prev_pos = prev_pos[is_match] + 1
        curr_pos = curr_pos[is_match] + 1
        lcp[rows] += 1
    return lcp


def _previous_smaller_indices(lcp: np.ndarray) -> np.ndarray:
    """Return the index of the previous smaller value (PSV) for each LCP entry, or 0 if there is none."""
    prev_run_end = (
        np.maximum.accumulate(np.arange(len(lcp)) * (np.diff(lcp, prepend=0) != 0)) - 1
    )
    psv = (prev_run_end * (lcp > 0)).astype(np.int32)
    pending = np.flatnonzero(lcp > 0)
    while len(pending := pending[lcp[psv[pending]] >= lcp[pending]]):
        psv[pending] = psv[psv[pending]]
    return psv
