"""An FM-index over the word ids of one document shard, with vectorized phrase search."""

from dataclasses import dataclass

import numpy as np

from cardlake.session import ship_module_to_executors

ship_module_to_executors(__name__)

SENTINEL = 0
INDEX_SCHEMA = (
    "struct<size: bigint, levels: array<binary>, sampled: binary, samples: binary>"
)


class _Bits:
    """A bit vector with constant-time rank queries (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        popcounts = np.bitwise_count(self._words).astype(np.int64)
        self._before = np.cumsum(popcounts) - popcounts
        self.zeros = len(bits) - int(popcounts.sum())

    def packed(self) -> bytes:
        return self._words.tobytes()

    @classmethod
    def unpacked(cls, packed: bytes, size: int) -> "_Bits":
        return cls(
            np.unpackbits(
                np.frombuffer(packed, np.uint8), count=size, bitorder="little"
            )
        )

    def at(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64) & 1 == 1
        )

    def rank(self, positions: np.ndarray) -> np.ndarray:
        word_idx = positions >> 6
        mask = (1 << (positions & 63).astype(np.uint64)) - 1
        return self._before[word_idx] + np.bitwise_count(self._words[word_idx] & mask)

    def child(self, positions: np.ndarray, bit: np.ndarray) -> np.ndarray:
        """Map `positions` to the next level, where zeros are stably partitioned before ones."""
        ones = self.rank(positions)
        return np.where(bit, self.zeros + ones, positions - ones)


@dataclass(frozen=True)
class WaveletTree:
    """A wavelet tree stored by level, least significant bit first, so its leaves are sorted."""

    levels: list[_Bits]

    @classmethod
    def of(cls, symbols: np.ndarray) -> "WaveletTree":
        levels = []
        for level in range(int(symbols.max()).bit_length()):
            bits = symbols >> level & 1 == 1
            levels.append(_Bits(bits))
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])
        return cls(levels)

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count each symbol's occurrences before its position, plus all smaller symbols."""
        for level, bits in enumerate(self.levels):
            positions = bits.child(positions, symbols >> level & 1)
        return positions

    def own_rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the `rank` of the symbols stored at `positions`."""
        for bits in self.levels:
            positions = bits.child(positions, bits.at(positions))
        return positions


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. An earlier `SENTINEL` sorts before a later one."""
    size = len(text)
    is_sentinel = text == SENTINEL
    sentinel_counts = np.cumsum(is_sentinel)
    rank = np.where(is_sentinel, sentinel_counts, text + sentinel_counts[-1])
    base = max(size, int(rank.max()) + 1)
    suffix_array = np.arange(size)
    tied = np.arange(size)
    prefix_length = 1
    while len(tied):
        suffixes = suffix_array[tied]
        keys = (
            rank[suffixes] * base + rank[np.minimum(suffixes + prefix_length, size - 1)]
        )
        sort_order = np.argsort(keys)
        suffix_array[tied] = suffixes = suffixes[sort_order]
        is_boundary = np.diff(keys[sort_order], prepend=-1, append=-1) != 0
        rank[suffixes] = np.maximum.accumulate(np.where(is_boundary[:-1], tied, 0))
        tied = tied[~(is_boundary[:-1] & is_boundary[1:])]
        prefix_length *= 2
    return suffix_array


@dataclass(frozen=True)
class FMIndex:
    """An FM-index over a text of positive symbols, with each document terminated by `SENTINEL`.

    Stores the Burrows-Wheeler transform in a wavelet tree, plus suffix array samples at every
    `sample_rate`-th text position and at the start of each document.
    """

    _size: int
    _preceding: WaveletTree
    _sampled: _Bits
    _samples: np.ndarray

    @classmethod
    def of(cls, text: np.ndarray, sample_rate: int) -> "FMIndex":
        suffixes = build_suffix_array(text)
        bwt = text[suffixes - 1]
        is_sampled = (suffixes % sample_rate == 0) | (bwt == SENTINEL)
        return cls(
            len(text), WaveletTree.of(bwt), _Bits(is_sampled), suffixes[is_sampled]
        )

    def to_record(self) -> dict:
        """Serialize the index to a dict matching the Spark type `INDEX_SCHEMA`."""
        return {
            "size": self._size,
            "levels": [bits.packed() for bits in self._preceding.levels],
            "sampled": self._sampled.packed(),
            "samples": self._samples.astype("<i4").tobytes(),
        }

    @classmethod
    def from_record(
        cls, size: int, levels: list, sampled: bytes, samples: bytes
    ) -> "FMIndex":
        tree = WaveletTree([_Bits.unpacked(level, size) for level in levels])
        return cls(
            size, tree, _Bits.unpacked(sampled, size), np.frombuffer(samples, "<i4")
        )

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each phrase's first suffix array row and match count, using backward search.

        Each phrase is a slice of `symbols`, where `SENTINEL` marks an out-of-vocabulary symbol.
        """
        oov_counts = np.concatenate([[0], np.cumsum(symbols == SENTINEL)])
        active = np.flatnonzero(oov_counts[starts + lengths] == oov_counts[starts])
        low, high = np.zeros((2, len(starts)), np.int64)
        high[active] = self._size
        for step in range(1, lengths.max(initial=0) + 1):
            active = active[(lengths[active] >= step) & (low[active] < high[active])]
            symbol = symbols[starts[active] + lengths[active] - step]
            low[active] = self._preceding.rank(symbol, low[active])
            high[active] = self._preceding.rank(symbol, high[active])
        return low, high - low

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text positions of `rows` by following the LF mapping to a sampled suffix."""
        positions = np.empty_like(rows)
        active = np.arange(len(rows))
        steps = 0
        while len(rows):
            is_sampled = self._sampled.at(rows)
            positions[active[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + steps
            )
            rows = self._preceding.own_rank(rows[~is_sampled])
            active = active[~is_sampled]
            steps = steps + 1
        return positions
