"""Canonical length-limited Huffman codes in numpy: build, pack and unpack ids."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np

MOST_BITS = 16
CHECKPOINT_IDS = 256


def code_lengths(counts: np.ndarray, most_bits: int) -> np.ndarray:
    """Optimal code length of each symbol, at most ``most_bits``; 0 for symbols that never occur.

    Package-merge: at each of the levels, symbols and pairs of the level below are
    sorted by weight; a symbol's length is how often it is among the items chosen.
    """
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.uint8)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    if len(used) > 1 << most_bits:
        raise ValueError(f"{len(used)} symbols don't fit codes of {most_bits} bits")
    order = used[np.argsort(counts[used], kind="stable")]
    leaves = counts[order].astype(np.int64)
    pairs, levels = np.zeros(0, np.int64), []
    for _ in range(most_bits):
        items = np.concatenate([leaves, pairs])
        by_weight = np.argsort(items, kind="stable")
        levels.append(by_weight < len(leaves))
        items = items[by_weight][:len(items) // 2 * 2]
        pairs = items[::2] + items[1::2]
    chosen = 2 * len(leaves) - 2
    for is_leaf in reversed(levels):
        n_leaves = int(is_leaf[:chosen].sum())
        lengths[order[:n_leaves]] += 1
        chosen = 2 * (chosen - n_leaves)
    return lengths


@dataclass(frozen=True)
class CodeBook:
    """Canonical codes: by length, then by symbol; the lengths alone define them."""

    lengths: np.ndarray

    @cached_property
    def order(self) -> np.ndarray:
        used = np.flatnonzero(self.lengths)
        return used[np.argsort(self.lengths[used], kind="stable")]

    @cached_property
    def codes(self) -> np.ndarray:
        sizes = self.lengths[self.order].astype(np.int64)
        steps = np.left_shift(1, MOST_BITS - sizes)
        codes = np.zeros(len(self.lengths), np.uint64)
        codes[self.order] = (np.cumsum(steps) - steps) >> (MOST_BITS - sizes)
        return codes

    @cached_property
    def table(self) -> tuple[np.ndarray, np.ndarray]:
        """Symbol and code length for every value of the next ``MOST_BITS`` bits."""
        sizes = self.lengths[self.order]
        repeats = np.left_shift(1, MOST_BITS - sizes.astype(np.int64))
        symbols, lengths = np.zeros(1 << MOST_BITS, np.uint32), np.ones(1 << MOST_BITS, np.int64)
        symbols[:repeats.sum()], lengths[:repeats.sum()] = np.repeat(self.order, repeats), np.repeat(sizes, repeats)
        return symbols, lengths

    def pack(self, ids: np.ndarray, counts: np.ndarray) -> tuple[list[bytes], list[np.ndarray]]:
        """Each block's code bits, and the bit offsets of every ``CHECKPOINT_IDS``-th id in it.

        Blocks follow each other in ``ids``, ``counts`` ids each (one at least).
        """
        lengths = self.lengths[ids].astype(np.int64)
        ends = np.cumsum(lengths)
        last = np.cumsum(counts) - 1
        first = last - counts + 1
        before = ends[first] - lengths[first]
        n_bytes = (ends[last] - before + 7) // 8
        byte_ends = np.cumsum(n_bytes)
        at = ends - lengths + np.repeat(8 * (byte_ends - n_bytes) - before, counts)
        word, room = at >> 6, 64 - (at & 63) - lengths
        codes = self.codes[ids]
        spills = room < 0
        shifted = np.where(spills, codes >> np.maximum(-room, 0).astype(np.uint64),
                           codes << np.maximum(room, 0).astype(np.uint64))
        starts = np.flatnonzero(np.diff(word, prepend=-1))
        words = np.zeros(word[-1] + 2, np.uint64)
        words[word[starts]] = np.bitwise_or.reduceat(shifted, starts)
        words[word[spills] + 1] |= codes[spills] << (64 + room[spills]).astype(np.uint64)
        packed = words.astype(">u8").tobytes()
        blocks = [packed[end - size:end] for end, size in zip(byte_ends.tolist(), n_bytes.tolist())]
        bit_starts = 8 * (byte_ends - n_bytes)
        checkpoints = [(at[low:high + 1:CHECKPOINT_IDS] - bit).astype(np.int32)
                       for low, high, bit in zip(first.tolist(), last.tolist(), bit_starts.tolist())]
        return blocks, checkpoints

    def unpack(self, blocks: list[bytes], checkpoints: list[np.ndarray], counts: np.ndarray) -> np.ndarray:
        """The ids of all blocks in order. All stretches between checkpoints are read side by side."""
        data = np.frombuffer(b"".join(blocks) + bytes(4), np.uint8).astype(np.uint32)
        ahead = (data[:-2] << 16) | (data[1:-1] << 8) | data[2:]
        byte_starts = np.cumsum([0, *map(len, blocks)])[:-1]
        n_stretches = np.fromiter(map(len, checkpoints), np.int64, len(checkpoints))
        at = np.concatenate(checkpoints).astype(np.int64) + np.repeat(8 * byte_starts, n_stretches)
        number = np.arange(len(at)) - np.repeat(np.cumsum(n_stretches) - n_stretches, n_stretches)
        target = np.repeat(np.cumsum(counts) - counts, n_stretches) + CHECKPOINT_IDS * number
        size = np.minimum(np.repeat(counts, n_stretches) - CHECKPOINT_IDS * number, CHECKPOINT_IDS)
        longest_first = np.argsort(-size, kind="stable")
        at, target, size = at[longest_first], target[longest_first], size[longest_first]
        open_at = np.searchsorted(-size, -np.arange(CHECKPOINT_IDS), side="left")  # stretches with an id number k
        symbols, lengths = self.table
        ids = np.zeros(int(counts.sum()), np.uint32)
        for k in range(int(size.max(initial=0))):
            here = at[:open_at[k]]
            seen = (ahead[here >> 3] >> (8 - (here & 7)).astype(np.uint32)) & 0xFFFF
            ids[target[:open_at[k]] + k] = symbols[seen]
            here += lengths[seen]
        return ids
