"""Compressing token ids by adaptive prediction and range coding.

Ids are coded in blocks that start from a fresh model and carry a checksum, so
that each can be read alone.  Three orders predict the next id: what last
followed the previous two ids, what last followed the previous one, and how
often each id occurs at all.  A mixture that adapts to how reliable the first
two have been divides the coder's range among the three.  All blocks advance in
step, one id each, as NumPy arrays.
"""

from __future__ import annotations

import zlib
from typing import NamedTuple

import numpy as np

BLOCK_IDS = 4096
LANES = 2048
PREDICTIONS = 2048
# Parts of the coder's range: for the mixture of orders, and within order 0.
RANGE_BITS, SHARE_BITS, ORDER_0_BITS = 30, 16, 20
RATE = 5
LOW_WORD = np.uint64(0xFFFFFFFF)
WORD = np.uint64(32)


class CodedIds(NamedTuple):
    """``used`` ids with their ``shares`` for order 0, and per block its bytes and the CRC-32 of its ids."""

    used: np.ndarray
    shares: np.ndarray
    blocks: list[bytes]
    sums: list[int]


def _order_0_shares(counts: np.ndarray) -> np.ndarray:
    """Counts scaled to add up to ``2**ORDER_0_BITS``, at least 1 each."""
    total = 1 << ORDER_0_BITS
    if len(counts) > total // 2:
        raise ValueError(f"more than {total // 2} different ids")
    shares = 1 + counts * (total - len(counts)) // counts.sum()
    shares[np.argmax(shares)] += total - shares.sum()
    return shares


class _Interval:
    """The part of the number line that each lane has come down to."""

    def __init__(self, lanes: int):
        self.low = np.zeros(lanes, np.uint64)
        self.size = np.full(lanes, 2**64 - 1, np.uint64)

    def narrow(self, n: int, begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Take a part of the first ``n`` lanes' intervals; those whose upper 32 bits are settled give them up."""
        step = self.size[:n] >> np.uint64(RANGE_BITS)
        low = self.low[:n] + step * begin
        size = step * (end - begin)
        settled = (low ^ (low + size)) >> WORD == 0
        tight = (size >> WORD == 0) & ~settled
        if tight.any():
            size[tight] = (~low[tight] + np.uint64(1)) & LOW_WORD
        lane = np.flatnonzero(settled | tight)
        word = low[lane] >> WORD
        low[lane] <<= WORD
        size[lane] <<= WORD
        self.low[:n], self.size[:n] = low, size
        return lane, word


def _run(sizes: np.ndarray, used: np.ndarray, shares: np.ndarray, ids: np.ndarray | None, blocks: list[bytes] | None):
    """Write ``ids`` (place, lane) or read ``blocks``.  Lanes are in descending order of size.

    Both ways make the same predictions, so one loop serves both.
    """
    lanes, longest = len(sizes), int(sizes.max(initial=0))
    interval, written = _Interval(lanes), []
    edges = np.concatenate([[0], np.cumsum(shares)])
    if ids is None:
        out = np.zeros((longest, lanes), np.int64)
        words = np.frombuffer(b"".join(blocks) + bytes(8), "<u4").astype(np.uint64)
        after = np.cumsum([0, *(len(b) // 4 for b in blocks[:-1])])
        value = (words[after] << WORD) | words[after + 1]
        after = after + 2
    else:
        out = np.searchsorted(used, ids)
    follows = np.zeros((2, lanes * PREDICTIONS), np.int32)
    trust = np.zeros((2, lanes * PREDICTIONS), np.int8)
    # Upper ends of the parts of order 2 and order 1, by how far both are trusted and whether they agree.
    mixture = np.tile(np.array([1 << 14, 1 << 15], np.int32), (lanes * 32, 1))
    least = 2 << RATE
    full = (1 << SHARE_BITS) - least
    targets = np.array([[full - least, full], [least, full], [least, 2 * least]], np.int32)
    base, mixed = np.arange(lanes) * PREDICTIONS, np.arange(lanes) * 32
    one, two = np.zeros(lanes, np.int64), np.zeros(lanes, np.int64)
    scale = RANGE_BITS - SHARE_BITS
    whole = 1 << RANGE_BITS
    for t in range(longest):
        n = int(np.searchsorted(-sizes, -t, side="left"))
        one, two = one[:n], two[:n]
        slots = base[:n] + ((one * 40503 + two * 30011 >> 4) & (PREDICTIONS - 1)), base[:n] + (one & (PREDICTIONS - 1))
        guess, sure = [follows[k][slots[k]] for k in (0, 1)], [trust[k][slots[k]] for k in (0, 1)]
        context = mixed[:n] + (sure[0] * 8 + sure[1] * 2 + (guess[0] == guess[1]))
        ends = mixture[context]
        first, second = ends[:, 0].astype(np.int64) << scale, ends[:, 1].astype(np.int64) << scale
        rest = whole - second
        if ids is None:
            step = interval.size[:n] >> np.uint64(RANGE_BITS)
            place = np.minimum((value[:n] - interval.low[:n]) // step, np.uint64(whole - 1)).astype(np.int64)
            # The last id whose part begins at or before the place.
            inner = ((np.maximum(place - second, 0) + 1 << ORDER_0_BITS) - 1) // rest
            now = np.where(place < first, guess[0], np.where(place < second, guess[1], np.searchsorted(edges, inner, side="right") - 1))
            which = (place >= first).astype(np.int64) + (place >= second)
            out[t, :n] = now
        else:
            now = out[t, :n]
            which = np.where(now == guess[0], 0, np.where(now == guess[1], 1, 2))
        begin = np.where(which == 0, 0, np.where(which == 1, first, second + (edges[now] * rest >> ORDER_0_BITS)))
        end = np.where(which == 0, first, np.where(which == 1, second, second + (edges[now + 1] * rest >> ORDER_0_BITS)))
        lane, word = interval.narrow(n, begin.astype(np.uint64), end.astype(np.uint64))
        if ids is None:
            value[lane] = (value[lane] << WORD) | words[np.minimum(after[lane], len(words) - 1)]
            after[lane] += 1
        else:
            written.append((lane, word))
        mixture[context] = ends + ((targets[which] - ends) >> RATE)
        for k in (0, 1):
            trust[k][slots[k]] = np.where(guess[k] == now, np.minimum(sure[k] + 1, 3), 0)
            follows[k][slots[k]] = now
        one, two = now, one
    if ids is None:
        return used[out]
    # A point inside the last interval ends each block.
    last = interval.low + (interval.size >> np.uint64(1))
    written += [(np.arange(lanes), last >> WORD), (np.arange(lanes), last & LOW_WORD)]
    lane, word = (np.concatenate(x) for x in zip(*written))
    order = np.argsort(lane, kind="stable")
    word, bounds = word[order].astype("<u4"), np.searchsorted(lane[order], np.arange(lanes + 1))
    return [word[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])]


def encode_ids(ids: np.ndarray, block_ids: int = BLOCK_IDS) -> CodedIds:
    """Compress ids in blocks of ``block_ids``, the last of which may be shorter."""
    used, counts = np.unique(ids, return_counts=True)
    shares = _order_0_shares(counts) if len(ids) else counts
    blocks, sums = [], []
    for at in range(0, len(ids), LANES * block_ids):
        part = ids[at : at + LANES * block_ids]
        sizes = np.diff(np.append(np.arange(0, len(part), block_ids), len(part)))
        padded = np.full(len(sizes) * block_ids, used[0])
        padded[: len(part)] = part
        blocks += _run(sizes, used, shares, np.ascontiguousarray(padded.reshape(len(sizes), -1).T[: int(sizes.max())]), None)
        sums += [zlib.crc32(part[i : i + block_ids].astype("<u4").tobytes()) for i in range(0, len(part), block_ids)]
    return CodedIds(used, shares, blocks, sums)


def decode_ids(coded: CodedIds, total: int, block_ids: int = BLOCK_IDS) -> np.ndarray:
    """The ``total`` ids of consecutive blocks; raises ``ValueError`` if a block's checksum doesn't hold."""
    out = [np.zeros(0, np.uint32)]
    for at in range(0, len(coded.blocks), LANES):
        own = coded.blocks[at : at + LANES]
        sizes = np.minimum(block_ids, total - (at + np.arange(len(own))) * block_ids)
        rows = np.ascontiguousarray(_run(sizes, coded.used, coded.shares, None, own).T).astype("<u4")
        for row, size, expected in zip(rows, sizes, coded.sums[at : at + LANES]):
            if zlib.crc32(row[:size].tobytes()) != expected:
                raise ValueError("damaged block of token ids")
            out.append(row[:size])
    return np.concatenate(out)
