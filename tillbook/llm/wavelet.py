"""Token shard file format, based on a wavelet matrix (Claude, Navarro and Ordóñez, 2015).

Token ids are replaced by their frequency rank within the shard. Plane 0 stores the most significant
bit of each rank; each later plane stores the next bit, after a stable sort on the previous one.
Planes are compressed in blocks with a popcount per block, so a lookup decompresses only the blocks
it needs.

A file consists of ``MAGIC``, the header size (8 bytes, little-endian), the header, and the blocks
of all planes as Zstandard frames. The header is a Zstandard frame of six ``.npy`` arrays: the
alphabet, document ids, their null mask, document offsets, block popcounts and block sizes.
"""

import io
from collections.abc import Iterator, Sequence
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import zstandard

MAGIC = b"TBWAVE01"
BLOCK_BITS = 2**16


def _planes(symbols: np.ndarray, depth: int) -> Iterator[np.ndarray]:
    for shift in reversed(range(depth)):
        bits = symbols & (1 << shift) != 0
        yield bits
        symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])


def serialize_shard(
    ids: np.ndarray, doc_ids: Sequence[int | None], offsets: np.ndarray
) -> bytes:
    """Serialise token ``ids``, split into documents at ``offsets``, to the shard file format."""
    counts = np.bincount(ids)
    alphabet = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
    id_to_rank = np.zeros(len(counts), np.min_scalar_type(len(alphabet) - 1))
    id_to_rank[alphabet] = np.arange(len(alphabet))
    depth = max((len(alphabet) - 1).bit_length(), 1)

    compressor = zstandard.ZstdCompressor(level=1)
    frames = []
    popcounts = []
    for bits in _planes(id_to_rank[ids], depth):
        for block in np.split(bits, range(BLOCK_BITS, len(bits), BLOCK_BITS)):
            frames.append(compressor.compress(np.packbits(block)))
            popcounts.append(np.count_nonzero(block))

    header = io.BytesIO()
    for values in (
        alphabet.astype("<u4"),
        np.array([doc_id or 0 for doc_id in doc_ids], "<i8"),
        np.array([doc_id is None for doc_id in doc_ids]),
        offsets.astype("<i8"),
        np.array(popcounts, "<i4").reshape(depth, -1),
        np.array([len(frame) for frame in frames], "<i4").reshape(depth, -1),
    ):
        np.save(header, values)
    header_frame = compressor.compress(header.getvalue())
    return b"".join(
        [MAGIC, len(header_frame).to_bytes(8, "little"), header_frame, *frames]
    )


class _BitPlane:
    """A compressed bit plane with vectorised access, rank and select queries."""

    def __init__(
        self,
        file: BinaryIO,
        start: int,
        length: int,
        popcounts: np.ndarray,
        sizes: np.ndarray,
    ):
        self._file, self._length = file, length
        self._offsets = start + np.cumulative_sum(
            sizes, dtype=np.int64, include_initial=True
        )
        ones_before = np.cumulative_sum(popcounts, dtype=np.int64, include_initial=True)
        bits_before = np.minimum(np.arange(len(ones_before)) * BLOCK_BITS, length)
        self._before = (bits_before - ones_before, ones_before)
        self.zeros = int(self._before[0][-1])

    def _block(self, block_id: int) -> np.ndarray:
        start, end = self._offsets[block_id : block_id + 2].tolist()
        self._file.seek(start)
        packed = np.frombuffer(
            zstandard.decompress(self._file.read(end - start)), np.uint8
        )
        return np.unpackbits(packed)[: self._length - block_id * BLOCK_BITS].view(bool)

    def _visit(
        self, block_ids: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each distinct block's id, its bits and the indices of the queries that hit it."""
        order = np.argsort(block_ids, kind="stable")
        unique_ids, group_starts = np.unique(block_ids[order], return_index=True)
        for block_id, indices in zip(
            unique_ids.tolist(), np.split(order, group_starts[1:])
        ):
            yield block_id, self._block(block_id), indices

    def bits(self) -> np.ndarray:
        """Decompress the entire plane."""
        return np.concatenate(
            [self._block(block_id) for block_id in range(len(self._offsets) - 1)]
        )

    def access_and_rank(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each position's bit (false just past the end) and the number of ones before it."""
        values = np.empty(len(positions), bool)
        ranks = np.empty_like(positions)
        block_ids = np.minimum(positions // BLOCK_BITS, len(self._offsets) - 2)
        for block_id, bits, indices in self._visit(block_ids):
            offsets = positions[indices] - block_id * BLOCK_BITS
            values[indices] = np.append(bits, False)[offsets]
            ranks[indices] = (
                np.searchsorted(np.flatnonzero(bits), offsets)
                + self._before[1][block_id]
            )
        return values, ranks

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the k-th ``bit`` for each zero-based k in ``ranks``."""
        prefix_counts = self._before[bit]
        positions = np.empty_like(ranks)
        for block_id, bits, indices in self._visit(
            np.searchsorted(prefix_counts, ranks, "right") - 1
        ):
            offsets = np.flatnonzero(bits == bit)[
                ranks[indices] - prefix_counts[block_id]
            ]
            positions[indices] = block_id * BLOCK_BITS + offsets
        return positions


class Shard:
    """Reader for a shard file. Document ``i`` spans the tokens ``bounds[i]:bounds[i + 1]``."""

    def __init__(self, file: BinaryIO):
        if file.read(len(MAGIC)) != MAGIC:
            raise ValueError("not a token shard")
        header_frame = file.read(int.from_bytes(file.read(8), "little"))
        header = io.BytesIO(zstandard.decompress(header_frame))
        self._alphabet, doc_ids, is_null, self.bounds, popcounts, sizes = (
            np.load(header) for _ in range(6)
        )
        self.doc_ids = pa.array(doc_ids, mask=is_null)
        self.length = int(self.bounds[-1])
        starts = file.tell() + np.cumulative_sum(
            sizes.sum(axis=1), include_initial=True
        )
        self._planes = [
            _BitPlane(file, start, self.length, *metadata)
            for start, *metadata in zip(starts, popcounts, sizes)
        ]

    def _planes_with_bits(self, symbol: int) -> list[tuple[_BitPlane, int]]:
        return list(zip(self._planes, map(int, f"{symbol:0{len(self._planes)}b}")))

    def _sorted_range(self, token: int) -> tuple[int, int, int]:
        """Return the token's symbol and the range it occupies after the last plane's sort."""
        symbols = np.flatnonzero(self._alphabet == token)
        if not len(symbols):
            return 0, 0, 0
        bounds = np.array([0, self.length])
        for plane, bit in self._planes_with_bits(symbols[0]):
            _, ranks = plane.access_and_rank(bounds)
            bounds = plane.zeros + ranks if bit else bounds - ranks
        return symbols[0], *bounds.tolist()

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the tokens at the given positions."""
        symbols = np.zeros_like(positions)
        for plane in self._planes:
            bits, ranks = plane.access_and_rank(positions)
            positions = np.where(bits, plane.zeros + ranks, positions - ranks)
            symbols = 2 * symbols + bits
        return self._alphabet[symbols]

    def count(self, token: int) -> int:
        """Count the occurrences of the token."""
        _, low, high = self._sorted_range(token)
        return high - low

    def occurrences(self, token: int) -> np.ndarray:
        """Return the positions of the token in ascending order."""
        symbol, low, high = self._sorted_range(token)
        positions = np.arange(low, high)
        for plane, bit in reversed(self._planes_with_bits(symbol)):
            positions = plane.select(bit, positions - bit * plane.zeros)
        return positions

    def tokens(self) -> np.ndarray:
        """Decode all tokens by inverting each plane's sort, from the last plane to the first."""
        symbols = np.zeros(self.length, np.min_scalar_type(len(self._alphabet) - 1))
        for shift, plane in enumerate(reversed(self._planes)):
            bits = plane.bits()
            restored = np.empty_like(symbols)
            restored[np.flatnonzero(~bits)] = symbols[: plane.zeros]
            restored[np.flatnonzero(bits)] = symbols[plane.zeros :] | (1 << shift)
            symbols = restored
        return self._alphabet[symbols]
