"""The token file format: fixed-width, bit-packed ids in independently readable blocks.

    header   "TOKB", bits per id (uint32), ids per block (uint64)
    blocks   ids packed least significant bit first; blocks are byte-aligned, and only the last may be partial
    offsets  start offset of each block, then the end offset of the last block (uint64 each)
    footer   number of ids (uint64)

All numbers are little-endian.
"""

import struct

import numpy as np
import pyarrow as pa

from tartan.errors import TartanError
from tartan.llm.text import sliding_uint64

MAGIC, HEADER_FORMAT = b"TOKB", "<4sIQ"
BLOCK_IDS = 1 << 15


def min_bit_width(vocab_size: int) -> int:
    """Return the minimum number of bits needed to store any id below `vocab_size`."""
    return max(1, (vocab_size - 1).bit_length())


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Pack the lowest `bits` bits of each id into a contiguous byte string."""
    all_bits = np.unpackbits(
        ids.astype("<u4").view(np.uint8), bitorder="little"
    ).reshape(-1, 32)
    return np.packbits(all_bits[:, :bits], bitorder="little").tobytes()


def unpack(packed: bytes, bits: int, count: int, bit_offset: int = 0) -> np.ndarray:
    """Unpack `count` ids starting at `bit_offset`."""
    bit_positions = np.arange(bit_offset, bit_offset + count * bits, bits)
    words = sliding_uint64(np.frombuffer(packed, np.uint8))[bit_positions >> 3]
    return (words >> (bit_positions & 7).view(np.uint64)).astype("<u4") & np.uint32(
        (1 << bits) - 1
    )


class TokenWriter:
    """Appends ids to an open file, buffering less than one block between calls."""

    def __init__(self, file: pa.NativeFile, bits: int, ids_per_block: int = BLOCK_IDS):
        self._file = file
        self._bits = bits
        self._block_ids = ids_per_block
        self._offsets = [
            file.write(struct.pack(HEADER_FORMAT, MAGIC, bits, ids_per_block))
        ]
        self._waiting = np.empty(0, dtype=np.uint32)
        self.n_ids = 0

    def append(self, ids: np.ndarray) -> None:
        """Append `ids` and write out any full blocks."""
        if int(ids.max(initial=0)) >> self._bits:
            raise TartanError(f"id {ids.max()} does not fit in {self._bits} bits")
        self.n_ids += len(ids)
        self._waiting = np.concatenate([self._waiting, ids])
        while len(self._waiting) >= self._block_ids:
            self._write_block()

    def finish(self) -> None:
        """Write the last block, the offsets and the footer."""
        if len(self._waiting):
            self._write_block()
        self._file.write(np.array([*self._offsets, self.n_ids], dtype="<u8").tobytes())

    def _write_block(self) -> None:
        block, self._waiting = (
            self._waiting[: self._block_ids],
            self._waiting[self._block_ids :],
        )
        self._offsets.append(
            self._offsets[-1] + self._file.write(pack(block, self._bits))
        )


class TokenReader:
    """Provides random access to the ids in an open token file."""

    def __init__(self, file: pa.NativeFile):
        header = file.read_at(struct.calcsize(HEADER_FORMAT), 0)
        if not header.startswith(MAGIC):
            raise TartanError("this is not a token file")
        _, self.bits, self._block_ids = struct.unpack(HEADER_FORMAT, header)
        self._file = file
        self.n_ids = int.from_bytes(file.read_at(8, file.size() - 8), "little")
        table_bytes = 8 * (-(-self.n_ids // self._block_ids) + 1)
        table_start = file.size() - 8 - table_bytes
        if table_start < len(header) or file.read_at(
            8, file.size() - 16
        ) != table_start.to_bytes(8, "little"):
            raise TartanError("the token file is incomplete")
        self._offsets = np.frombuffer(
            file.read_at(table_bytes, table_start), "<u8"
        ).tolist()

    def read(self, offset: int, count: int) -> np.ndarray:
        """Read `count` ids starting at token position `offset`, fetching only their bytes in a single read."""
        if not 0 <= offset <= offset + count <= self.n_ids:
            raise TartanError(
                f"ids {offset} to {offset + count} are not among the file's {self.n_ids}"
            )
        if not count:
            return np.empty(0, dtype="<u4")
        stop = offset + count
        first_byte = self._bit_of(offset) // 8
        packed = memoryview(
            self._file.read_at(
                (self._bit_of(stop - 1) + self.bits + 7) // 8 - first_byte, first_byte
            )
        )
        boundaries = [
            offset,
            *range(
                offset - offset % self._block_ids + self._block_ids,
                stop,
                self._block_ids,
            ),
            stop,
        ]
        parts = []
        for start, end in zip(boundaries, boundaries[1:]):
            byte, bit = divmod(self._bit_of(start) - 8 * first_byte, 8)
            parts.append(
                unpack(
                    packed[byte : byte + (end - start) * self.bits // 8 + 2],
                    self.bits,
                    end - start,
                    bit,
                )
            )
        return np.concatenate(parts)

    def _bit_of(self, position: int) -> int:
        block_idx, position_in_block = divmod(position, self._block_ids)
        return 8 * self._offsets[block_idx] + position_in_block * self.bits
