"""NumPy utilities used inside Spark tasks: ragged ranges, hashing and lookup tables."""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import xxhash

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15).astype(np.int64)
_LANE_MASKS = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64).view(
    np.int64
)
_SHORT_SPAN_BYTES = 32
_XXH_PRIMES = (
    0x9E3779B185EBCA87,
    0xC2B2AE3D27D4EB4F,
    0x165667B19E3779F9,
    0x85EBCA77C2B2AE63,
    0x27D4EB2F165667C5,
)


def group_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert consecutive group sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def group_indices(counts: np.ndarray) -> np.ndarray:
    """Return each element's group index, given the sizes of consecutive groups."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + count)` for each start and count."""
    offsets = group_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def to_list_array(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.ListArray:
    """Split `values` into consecutive lists with the sizes in `counts`."""
    return pa.ListArray.from_arrays(pa.array(group_offsets(counts), pa.int32()), values)


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit integers with the bijective SplitMix64 finalizer."""
    bits = values.astype(np.uint64)
    bits ^= bits >> 30
    bits *= np.uint64(0xBF58476D1CE4E5B9)
    bits ^= bits >> 27
    bits *= np.uint64(0x94D049BB133111EB)
    bits ^= bits >> 31
    return bits.view(np.int64)


def span_hashes(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each `data[start:end]`, reading short spans in 8-byte lanes."""
    lanes = np.ndarray(len(data) + 1, "<i8", data + bytes(8), strides=(1,))
    sizes = ends - starts
    hashes = mix64(
        (lanes[starts] & _LANE_MASKS[np.minimum(sizes, 8)]) + sizes * _HASH_MULTIPLIER
    )
    pending = np.flatnonzero(sizes > 8)
    for offset in range(8, _SHORT_SPAN_BYTES, 8):
        remaining = sizes[pending] - offset
        lane = lanes[starts[pending] + offset] & _LANE_MASKS[np.minimum(remaining, 8)]
        hashes[pending] = mix64(hashes[pending] ^ lane)
        pending = pending[remaining > 8]
    hashes[pending] = xxh64(data, starts[pending], ends[pending])
    return hashes


def xxh64(
    data: bytes, starts: np.ndarray, ends: np.ndarray, seed: int = 0
) -> np.ndarray:
    """Compute the XXH64 hash of each `data[start:end]` as a signed integer."""
    digest = xxhash.xxh64_intdigest
    digests = [
        digest(data[start:end], seed)
        for start, end in zip(starts.tolist(), ends.tolist())
    ]
    return np.array(digests, np.uint64).view(np.int64)


def xxh64_longs(seeds: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Compute the XXH64 of each long with its seed, as Spark's `xxhash64` does to chain columns."""
    p1, p2, p3, p4, p5 = map(np.uint64, _XXH_PRIMES)
    lane = values.astype(np.uint64) * p2
    bits = (seeds.astype(np.uint64) + (p5 + 8)) ^ (lane << 31 | lane >> 33) * p1
    bits = (bits << 27 | bits >> 37) * p1 + p4
    bits ^= bits >> 33
    bits *= p2
    bits ^= bits >> 29
    bits *= p3
    bits ^= bits >> 32
    return bits.view(np.int64)


def rolling_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash each sliding window of `length` hashes, indexed by the window's start."""
    count = max(len(hashes) - length + 1, 0)
    combined = hashes[:count].copy()
    for offset in range(1, length):
        combined *= _HASH_MULTIPLIER
        combined += hashes[offset : offset + count]
    return mix64(combined)


def approx_argsort(values: np.ndarray) -> np.ndarray:
    """Return a stable argsort of 64-bit values, ignoring the low bits used to pack the index.

    Sorting the packed values directly is several times faster than `argsort`.
    """
    index_bits = len(values).bit_length()
    order = values >> index_bits << index_bits
    order |= np.arange(len(values), dtype=values.dtype)
    order.sort()
    order &= (1 << index_bits) - 1
    return order.view(np.int64)


def sort_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the stable sort indices and the sorted hashes. Fast when the high bits vary."""
    order = approx_argsort(hashes)
    sorted_hashes = hashes[order]
    if (sorted_hashes[1:] < sorted_hashes[:-1]).any():
        exact_order = np.argsort(sorted_hashes, kind="stable")
        return order[exact_order], sorted_hashes[exact_order]
    return order, sorted_hashes


def group_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the stable sort indices and the offset within them of each run of equal hashes."""
    order, sorted_hashes = sort_hashes(hashes)
    return order, np.flatnonzero(run_start_mask(sorted_hashes))


def unique_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a representative index and an occurrence count for each distinct value."""
    order = np.argsort(values)
    run_starts = np.flatnonzero(run_start_mask(values[order]))
    return order[run_starts], np.diff(run_starts, append=len(values))


def distinct_per_group(hashes: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
    """Return one index for each distinct (hash, group) pair, in arbitrary order."""
    return unique_counts(hashes + group_ids)[0]


class SortedTable:
    """A lookup table of numeric columns with unique 64-bit keys, sorted by key hash.

    A directory indexed by the high bits gives the start position, so lookups take a probe or two.
    Each column ends with a zero sentinel, which a missing key's position of -1 selects.
    """

    def __init__(self, keys: np.ndarray, columns: Mapping[str, np.ndarray]):
        order, hashes = sort_hashes(mix64(keys).view(np.uint64))
        bits = max(len(keys).bit_length(), 16)
        self._shift = np.uint64(64 - bits)
        self._hashes = np.append(hashes, np.uint64(2**64 - 1))
        bucket_sizes = np.bincount(
            (hashes >> self._shift).view(np.int64) + 1, minlength=1 << bits
        )
        self._directory = np.cumsum(bucket_sizes, dtype=np.int32)
        self.columns = {
            name: np.pad(values[order], (0, 1)) for name, values in columns.items()
        }

    @classmethod
    def from_arrow(cls, table: pa.Table) -> "SortedTable":
        """Build a lookup table from an Arrow table, indexed by its `key` column."""
        columns = {name: table[name].to_numpy() for name in table.column_names}
        return cls(columns.pop("key"), columns)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's position in the columns, or -1 if missing."""
        targets = mix64(keys).view(np.uint64)
        indices = self._directory[(targets >> self._shift).view(np.int64)].astype(
            np.int64
        )
        pending = np.flatnonzero(self._hashes[indices] < targets)
        while len(pending):
            indices[pending] += 1
            pending = pending[self._hashes[indices[pending]] < targets[pending]]
        indices[self._hashes[indices] != targets] = -1
        return indices

    def get(self, column: str, keys: np.ndarray) -> np.ndarray:
        """Return the value of `column` for each key, or zero if missing."""
        return self.columns[column][self.find(keys)]


def _hash_slots(keys: np.ndarray, table: np.ndarray, depth: int) -> np.ndarray:
    slots = keys.view(np.uint64) * np.uint64(
        pow(int(_HASH_MULTIPLIER), depth + 1, 2**64)
    )
    slots >>= 65 - len(table).bit_length()
    return slots.view(np.int64)


class KeyIndex:
    """A hash index mapping each distinct key of an array to one position, without sorting.

    Colliding keys overflow into a smaller table, so earlier keys are the fastest to look up.
    Only the keys are pickled.
    """

    def __init__(self, keys: np.ndarray):
        self._keys, self._tables = keys, []
        self._positions = self._enter(keys, np.arange(len(keys), dtype=np.int32))

    def __len__(self) -> int:
        return len(self._keys)

    def __reduce__(self):
        return type(self), (self._keys,)

    def _enter(self, keys: np.ndarray, positions: np.ndarray) -> np.ndarray:
        if not len(keys):
            return positions
        table = np.full(2 << len(keys).bit_length(), -1, np.int32)
        slots = _hash_slots(keys, table, len(self._tables))
        table[slots[::-1]] = positions[::-1]
        self._tables.append(table)
        indices = table.take(slots)
        collisions = np.flatnonzero(self._keys.take(indices) != keys)
        indices[collisions] = self._enter(keys[collisions], positions[collisions])
        return indices

    def _search(self, keys: np.ndarray, depth: int) -> np.ndarray:
        if depth == len(self._tables) or not len(keys):
            return np.full(len(keys), -1)
        table = self._tables[depth]
        indices = table.take(_hash_slots(keys, table, depth)).astype(np.int64)
        collisions = np.flatnonzero((self._keys[indices] != keys) & (indices >= 0))
        indices[collisions] = self._search(keys[collisions], depth + 1)
        return indices

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's position, or -1 if missing."""
        return self._search(keys, 0)

    def firsts(self) -> np.ndarray:
        """Return the positions of the distinct keys in ascending order."""
        return np.flatnonzero(self._positions == np.arange(len(self), dtype=np.int32))

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum `values` by key, at each key's position. A trailing zero handles position -1."""
        sums = np.zeros(len(self) + 1, values.dtype)
        np.add.at(sums, self._positions.astype(np.int64), values)
        return sums
