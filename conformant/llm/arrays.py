"""Text and number arrays as numpy sees them: word hashes, n-grams and packed columns.

Words are the runs of bytes outside ``[\\x20\\x09-\\x0D]`` of the UTF-8 text with A-Z
lower-cased. A word is known by a 64-bit hash; the hash spreads ordinary text evenly but
is not meant to withstand texts built to collide.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 18
_SPACE = re.compile(rb"[\x20\x09-\x0D]")
WHITE_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
#: White space, marks and control characters of ASCII: words are then letters and digits only.
MARKS = np.array([i < 128 and not chr(i).isalnum() for i in range(256)])
_MULTIPLIER = 0x9E3779B97F4A7C15 | 1
_BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that near inputs give unrelated outputs."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _Powers:
    """Powers of the hash's multiplier and of its inverse modulo 2**64, as far as asked for."""

    def __init__(self) -> None:
        self.up = self.down = np.empty(0, np.uint64)

    def get(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, 2 * CHUNK_BYTES)
            self.up = np.cumprod(np.full(size, _MULTIPLIER, np.uint64))
            self.down = np.cumprod(np.full(size, pow(_MULTIPLIER, -1, 2**64), np.uint64))
        return self.up, self.down


hash_powers = _Powers()


def texts_of(column: pa.Array) -> list[bytes]:
    """UTF-8 bytes of each text; a null text is empty."""
    return [x or b"" for x in column.cast(pa.large_string()).cast(pa.large_binary()).to_pylist()]


def slices(batches: Iterator[pa.RecordBatch], rows: int = 1000, size: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """The rows of the batches in runs of at most ``rows`` and ``size`` bytes, to bound the arrays made of them. A longer row is a run of its own."""
    for batch in batches:
        waiting = [batch]
        while waiting:
            run = waiting.pop()
            half = run.num_rows // 2
            if run.num_rows > rows or half and run.nbytes > size:
                waiting += [run.slice(half), run.slice(0, half)]
            elif run.num_rows:
                yield run


def _pieces(texts: list[bytes]) -> Iterator[tuple[bytes, int]]:
    """Every text whole, or cut at white space if it is longer than a chunk; with its place."""
    for i, text in enumerate(texts):
        start = 0
        while len(text) - start > CHUNK_BYTES and (cut := _SPACE.search(text, start + CHUNK_BYTES)):
            yield text[start : cut.start()], i
            start = cut.end()
        yield (text[start:] if start else text), i


def _hash_chunk(pieces: list[bytes], between: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of the pieces in order, and how many each piece has."""
    data = np.frombuffer(b" " + b" ".join(pieces).lower() + b" ", np.uint8)
    blank = between[data]
    edges = np.flatnonzero(blank[1:] != blank[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    up, down = hash_powers.get(len(data))
    sums = np.cumsum(_BYTE_VALUES[data] * up[: len(data)])
    hashes = mix((sums[ends - 1] - sums[starts - 1]) * down[starts])
    offsets = 1 + np.cumsum([0] + [len(x) + 1 for x in pieces])
    return hashes, np.diff(np.searchsorted(starts, offsets))


def word_hashes(texts: list[bytes], between: np.ndarray = WHITE_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the texts in order (uint64), and the number of words of each text.

    ``between`` tells for each byte whether it separates words; white space always must.
    """
    counts, hashes, chunk, places, size = np.zeros(len(texts), np.int64), [np.empty(0, np.uint64)], [], [], 0

    def flush() -> None:
        if chunk:
            found, n = _hash_chunk(chunk, between)
            hashes.append(found)
            np.add.at(counts, places, n)

    for piece, i in _pieces(texts):
        if size + len(piece) > CHUNK_BYTES:
            flush()
            chunk, places, size = [], [], 0
        chunk.append(piece)
        places.append(i)
        size += len(piece) + 1
    flush()
    return np.concatenate(hashes), counts


def pack_sorted(keys: np.ndarray) -> bytes:
    """Ascending uint64 keys as byte planes of their differences, which compress well."""
    steps = np.diff(keys, prepend=np.uint64(0))
    return steps.view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack_sorted(data: bytes) -> np.ndarray:
    """The keys that ``pack_sorted`` packed."""
    return np.cumsum(np.frombuffer(data, np.uint8).reshape(8, -1).T.copy().view(np.uint64).ravel())


def pack_numbers(values: np.ndarray) -> bytes:
    """Whole numbers below 2**32 as byte planes."""
    return values.astype(np.uint32).view(np.uint8).reshape(-1, 4).T.tobytes()


def unpack_numbers(data: bytes) -> np.ndarray:
    """The numbers that ``pack_numbers`` packed, as int64."""
    return np.frombuffer(data, np.uint8).reshape(4, -1).T.copy().view(np.uint32).ravel().astype(np.int64)


def pack_totals(values: np.ndarray) -> bytes:
    """Whole numbers of any size as byte planes; those of small numbers are mostly zeros, which compress well."""
    return values.astype(np.int64).view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack_totals(data: bytes) -> np.ndarray:
    """The numbers that ``pack_totals`` packed."""
    return np.frombuffer(data, np.uint8).reshape(8, -1).T.copy().view(np.int64).ravel()
