"""Build and merge Burrows-Wheeler transforms (BWTs) of shards of byte strings.

Suffixes are sorted only within a shard. The merge reads only the BWTs and iteratively refines their
interleave (Holt and McMillan, "Merging of multi-string BWTs with applications", 2014). The iteration
at which two rows diverge gives their longest common prefix, or LCP (Egidi and Manzini, "Lightweight
BWT and LCP merging via the Gap algorithm", 2017). Those papers advance one symbol per iteration.
This implementation uses prefix doubling because repeats are hundreds of bytes long.
"""

from collections.abc import Sequence
from functools import cached_property

import numpy as np

from paytally.llm.support.tasks import lengths_to_offsets

# A shard is encoded as its strings, each followed by a separator, and a final end sentinel.
SYMBOL = np.dtype("<u2")
_END, _SEPARATOR, _FIRST_BYTE = 0, 1, 2
_SYMBOL_BITS = 9
_SYMBOLS_PER_KEY = 7
_ROW_BITS = 32
_ROW_MASK = (1 << _ROW_BITS) - 1
_WALKERS = 128


def transform(strings: Sequence[bytes]) -> np.ndarray:
    """Return the BWT of one shard: the symbol preceding each suffix, in sorted suffix order."""
    symbols = np.frombuffer(b"".join(strings), np.uint8).astype(SYMBOL) + _FIRST_BYTE
    symbols = np.insert(
        symbols, lengths_to_offsets([len(string) for string in strings])[1:], _SEPARATOR
    )
    symbols = np.pad(symbols, (0, 1), constant_values=_END)
    return symbols[_suffix_array(symbols) - 1]


def _suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only suffixes that are still tied."""
    size = len(symbols)
    padded = np.pad(symbols, (0, _SYMBOLS_PER_KEY))
    keys = np.zeros(size, np.int64)
    for shift in range(_SYMBOLS_PER_KEY):
        keys = (keys << _SYMBOL_BITS) | padded[shift : shift + size]

    suffix_array = np.empty(size, np.int64)
    ranks = np.empty(size, np.int64)
    rows = suffixes = np.arange(size)
    depth = _SYMBOLS_PER_KEY
    while len(rows):
        sort_order = np.argsort(keys, kind="stable")
        keys = keys[sort_order]
        suffixes = suffixes[sort_order]
        suffix_array[rows] = suffixes
        is_boundary = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        ranks[suffixes] = np.maximum.accumulate(rows * is_boundary[:-1])
        tied_indices = np.flatnonzero(~(is_boundary[:-1] & is_boundary[1:]))
        rows = rows[tied_indices]
        suffixes = suffixes[tied_indices]
        keys = ranks[suffixes] * size + ranks[suffixes + depth]
        depth *= 2
    return suffix_array


class MergedSuffixes:
    """The merged suffix order of several shards, sorted on the first ``depth`` bytes.

    Rows are numbered consecutively across shards, in input order.

    Attributes:
        interleave: row indices in merged order.
        common_prefixes: the LCP length in bytes of each suffix after the first with its
            predecessor, capped at ``depth``. A common prefix stops at the end of a string.
    """

    def __init__(self, bwts: Sequence[np.ndarray], depth: int):
        self._depth = depth
        self._bases = lengths_to_offsets([len(bwt) for bwt in bwts])
        # A stable sort of a BWT maps each row to the row of the next suffix (inverse LF mapping).
        self._successors = [np.argsort(bwt, kind="stable") for bwt in bwts]
        next_rows = np.concatenate(
            [rows + offset for rows, offset in zip(self._successors, self._bases)]
        )
        first_symbols = np.concatenate(bwts)[next_rows].astype(np.int32)
        self._first_bytes = (first_symbols - _FIRST_BYTE).astype(np.uint8)
        # Rows in a block share the prefix compared so far. Each separator gets its own block.
        block_ids = np.where(
            first_symbols < _FIRST_BYTE,
            np.arange(len(first_symbols)),
            len(first_symbols) + first_symbols,
        )

        jump_tables = []
        tie_counts = np.zeros(len(first_symbols) - 1, np.int8)
        for _ in range(depth.bit_length()):
            # Pack the block id and next row into one integer so a single lookup fetches both.
            block_ids <<= _ROW_BITS
            jump_tables.append(block_ids | next_rows)
            next_entries = jump_tables[-1][next_rows]
            np.bitwise_and(next_entries, _ROW_MASK, out=next_rows)
            next_entries >>= _ROW_BITS
            block_ids |= next_entries
            self.interleave, is_boundary = _refine_blocks(block_ids)
            tie_counts += ~is_boundary
        self.common_prefixes = np.minimum(
            _compute_lcp(self.interleave, jump_tables, tie_counts), depth
        )

    @cached_property
    def _rows(self) -> np.ndarray:
        """The row index of each position in the concatenated shard texts."""
        shards = zip(self._successors, self._bases)
        return np.concatenate(
            [
                _inverse_suffix_array(successors) + offset
                for successors, offset in shards
            ]
        )

    def text(self) -> np.ndarray:
        """Reconstruct the shard texts, with arbitrary bytes for separators and end sentinels."""
        return self._first_bytes.take(self._rows)

    def repeated(self, weights: np.ndarray) -> np.ndarray:
        """Return a mask of the text positions whose ``depth``-byte substring occurs at least twice.

        ``weights`` gives the number of occurrences that each position represents.
        """
        interval_ids = np.empty(len(weights), np.int64)
        interval_ids[self.interleave] = lengths_to_offsets(
            self.common_prefixes < self._depth
        )
        interval_ids = interval_ids.take(self._rows)
        return np.bincount(interval_ids, weights).take(interval_ids) >= 2

    def longest_matches(self, mask: np.ndarray) -> np.ndarray:
        """Return each selected position's longest match length with any other selected position.

        ``mask`` selects positions in the shard texts. Lengths are in bytes, capped at ``depth``,
        and 0 for unselected positions.
        """
        row_mask = np.empty_like(mask)
        lengths = np.zeros(len(mask), np.int32)
        row_mask[self._rows] = mask
        ranks = np.flatnonzero(row_mask.take(self.interleave))
        if len(ranks) > 1:
            lcp = np.pad(
                np.minimum.reduceat(self.common_prefixes[: ranks[-1]], ranks[:-1]), 1
            )
            lengths[self.interleave.take(ranks)] = np.maximum(lcp[:-1], lcp[1:])
        return lengths.take(self._rows)


def _refine_blocks(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Overwrite ``keys`` with new block ids and return the interleave and block boundary mask."""
    # Keys are already sorted within each shard, so the stable sort only merges one run per shard.
    interleave = np.argsort(keys, kind="stable")
    sorted_keys = keys[interleave]
    is_boundary = sorted_keys[1:] != sorted_keys[:-1]
    sorted_keys[0], sorted_keys[1:] = 0, is_boundary
    keys[interleave] = sorted_keys.cumsum(out=sorted_keys)
    return interleave, is_boundary


def _compute_lcp(
    interleave: np.ndarray, jump_tables: Sequence[np.ndarray], tie_counts: np.ndarray
) -> np.ndarray:
    """Compute the LCP lengths of adjacent suffixes by binary lifting over the jump tables.

    ``tie_counts`` holds the number of iterations that left each adjacent pair in the same block,
    which is the highest level that needs checking.
    """
    lengths = np.full(len(tie_counts), 1 << len(jump_tables), np.int32)
    for max_level in range(len(jump_tables)):
        ranks = np.flatnonzero(tie_counts == max_level)
        left_rows = interleave[ranks]
        right_rows = interleave[ranks + 1]
        lcp = np.zeros(len(ranks), np.int32)
        for level in range(max_level, -1, -1):
            left_entries = jump_tables[level][left_rows]
            right_entries = jump_tables[level][right_rows]
            same_block = (left_entries ^ right_entries) <= _ROW_MASK
            lcp += lcp + same_block
            if level:
                left_rows += ((left_entries & _ROW_MASK) - left_rows) * same_block
                right_rows += ((right_entries & _ROW_MASK) - right_rows) * same_block
        lengths[ranks] = lcp
    return lengths


def _inverse_suffix_array(successors: np.ndarray) -> np.ndarray:
    """Map shard positions to rows. Row 0 is the end sentinel, and its successor starts the text."""
    rows, jump_table = successors[:1], successors
    while len(rows) < _WALKERS:
        rows = np.concatenate([rows, jump_table[rows]])
        jump_table = jump_table[jump_table]
    chunks = [rows]
    for _ in range(len(successors) // _WALKERS):
        chunks.append(jump_table[chunks[-1]])
    return np.concatenate(chunks)[: len(successors)]
