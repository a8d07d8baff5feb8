"""Pack integer columns into one compressed binary value, for data with a record per corpus word.

A Spark row of a few longs takes about 25 bytes in a shuffle; a small packed integer takes 1 or 2.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa

from coldcount.llm import arrays

Columns = list[np.ndarray]
_MAX_PLANES = 6
# Byte planes stored for wide columns such as hashes. The high bytes are run-length encoded.
_LOW_PLANES = 3


def pack(columns: Sequence[np.ndarray]) -> bytes:
    """Serialize integer columns, which may differ in length, as compressed byte planes.

    Plane `i` holds byte `i` of every value in a column.
    """
    codec = pa.Codec("zstd", 1)
    header = []
    payload = []
    for column in columns:
        values = np.ascontiguousarray(column, "<i8")
        byte_width = (int(values.view("<u8").max(initial=0)).bit_length() + 7) // 8
        num_planes = _LOW_PLANES if byte_width > _MAX_PLANES else byte_width
        planes = [
            codec.compress(values.view(np.uint8)[i::8].copy())
            for i in range(num_planes)
        ]
        run_starts, rle_data = [], b""
        if byte_width > num_planes:
            high_bits = values >> 8 * num_planes
            run_starts = np.flatnonzero(arrays.run_start_mask(high_bits))
            rle_data = codec.compress(
                np.concatenate(
                    [high_bits[run_starts], np.diff(run_starts, append=len(high_bits))]
                )
            )
        plane_sizes = [*map(len, planes), *[0] * (_MAX_PLANES - num_planes)]
        header.append([len(values), len(run_starts), len(rle_data), *plane_sizes])
        payload += [rle_data, *planes]
    return b"".join([bytes([len(header)]), np.array(header, "<i4").tobytes(), *payload])


def unpack(data: bytes) -> Columns:
    """Deserialize the output of `pack` into int64 columns."""
    header = np.frombuffer(data, "<i4", (_MAX_PLANES + 3) * data[0], 1).reshape(
        data[0], -1
    )
    codec = pa.Codec("zstd")
    offset = 1 + header.nbytes
    columns = []
    for length, num_runs, rle_size, *plane_sizes in header.tolist():
        if rle_size:
            runs = np.frombuffer(
                codec.decompress(data[offset : offset + rle_size], 16 * num_runs),
                np.int64,
            )
            values = np.repeat(
                (runs[:num_runs] << 8 * _LOW_PLANES).astype("<i8"), runs[num_runs:]
            )
        else:
            values = np.zeros(length, "<i8")
        offset += rle_size
        for i, size in enumerate(filter(None, plane_sizes)):
            plane = codec.decompress(data[offset : offset + size], length)
            values.view(np.uint8)[i::8] = np.frombuffer(plane, np.uint8)
            offset += size
        columns.append(values)
    return columns


def concat_parts(parts: Iterable[Columns]) -> Columns:
    """Concatenate the records of all parts, preserving order."""
    return [np.concatenate(column) for column in zip(*parts)]


def coalesce_parts(parts: Iterable[Columns], min_records: int) -> Iterator[Columns]:
    """Merge consecutive parts into batches of at least `min_records` records.

    The last batch may be smaller, but no batch is empty.
    """
    buffer, num_records = [], 0
    for part in parts:
        buffer.append(part)
        num_records += len(part[0])
        if num_records >= min_records:
            batch = concat_parts(buffer)
            buffer = []
            num_records = 0
            yield batch
    if num_records:
        yield concat_parts(buffer)
