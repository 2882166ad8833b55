"""Whole texts as numpy arrays: UTF-8 bytes, words and hashes of words and word sequences.

Texts arrive in Arrow batches, whose string buffers numpy reads in place. A batch is worked through
in slices small enough for the processor cache, so that memory stays bounded however many or long its rows are (one
text longer than a slice is a slice of its own). Nothing here ever cuts a text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text worked on at a time.
SLICE_BYTES = 1 << 18

#: White space between words: tab, line feed, vertical tab, form feed, carriage return, space.
WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit values (the splitmix64 finaliser)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def byte_codes(seed: int, lower: bool = False) -> np.ndarray:
    """A 64-bit code for each byte value; with ``lower``, A-Z have the codes of a-z."""
    codes = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(seed))
    if lower:
        codes[65:91] = codes[97:123]
    return codes


_BASE = 0x5851F42D4C957F2D
_INVERSE = pow(_BASE, -1, 1 << 64)
_POWERS: dict[int, np.ndarray] = {}


def _powers(base: int, count: int) -> np.ndarray:
    known = _POWERS.get(base)
    if known is None or len(known) < count:
        steps = np.full(max(count, SLICE_BYTES + 1), base, np.uint64)
        steps[0] = 1
        known = np.multiply.accumulate(steps)
        if len(known) <= 16 * SLICE_BYTES:
            _POWERS[base] = known
    return known[:count]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """A 64-bit polynomial hash of each byte span ``[start, end)``, equal for equal bytes."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(codes[data] * _powers(_BASE, len(data)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _powers(_INVERSE, len(data) + 1)[starts])


@dataclass
class TextSlice:
    """Some consecutive rows of a batch: their bytes, end to end, and where each text begins."""

    rows: pa.RecordBatch
    data: np.ndarray
    offsets: np.ndarray

    def words(self, codes: np.ndarray) -> Words:
        """The words of every text, in order."""
        solid = ~WHITE_SPACE[self.data]
        first = solid.copy()
        first[1:] &= ~solid[:-1]
        begins = self.offsets[:-1][self.offsets[:-1] < self.offsets[1:]]
        first[begins] = solid[begins]
        last = solid.copy()
        last[:-1] &= ~solid[1:] | first[1:]
        starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
        return Words(starts, ends, span_hashes(self.data, starts, ends, codes),
                     np.searchsorted(starts, self.offsets))


@dataclass
class Words:
    """Byte spans and hashes of words; text ``i`` has words ``bounds[i]`` to ``bounds[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray

    def shingles(self, width: int) -> np.ndarray:
        """At each word, the hash of the ``width`` words from there on (across texts too)."""
        return sequence_hashes(self.hashes, width)


def sequence_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """At each position, the hash of ``width`` consecutive hashes; the tail lacks successors."""
    out = np.full(max(0, len(hashes) - width + 1), width, np.uint64)
    for i in range(width):
        out = mix(out * np.uint64(0x9E3779B97F4A7C15) + hashes[i:i + len(out)])
    return out


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text",
                limit: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """Cut batches into slices of about ``limit`` bytes of text; a null text counts as empty."""
    for batch in batches:
        texts = batch.column(batch.schema.get_field_index(column))
        raw = texts.cast(pa.large_string()).fill_null("").cast(pa.large_binary())
        _, offsets, data = raw.buffers()
        offsets = np.frombuffer(offsets, np.int64)[raw.offset:raw.offset + len(raw) + 1]
        data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
        start = 0
        while start < len(raw):
            stop = int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1
            stop = min(len(raw), max(start + 1, stop))
            yield TextSlice(batch.slice(start, stop - start), data[offsets[start]:offsets[stop]],
                            offsets[start:stop + 1] - offsets[start])
            start = stop


def int64_lists(parts: list[np.ndarray]) -> pa.Array:
    """A column of lists from one array for each row."""
    offsets = np.zeros(len(parts) + 1, np.int32)
    np.cumsum([len(part) for part in parts], out=offsets[1:])
    values = np.concatenate(parts) if parts else np.zeros(0, np.int64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.view(np.int64)))
