"""Tokenize texts through their distinct segments.

Byte-level BPE never merges across the start of a run of white space that follows other
characters, so a text's ids are those of its segments in a row, each of which starts with
such a run.  A task finds the segments in the texts' bytes, encodes each distinct one once
and gathers the rest from a table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa

from shelfmap.llm.byte_text import IS_SPACE, text_slices

#: UTF-8 of the characters beyond ASCII with the Unicode property White_Space, as big-endian numbers.
WIDE_SPACES = np.array([int.from_bytes(chr(c).encode()) for c in (0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)])
#: Distinct segments that a task remembers before it starts anew.
MOST_SEGMENTS = 1_000_000


def segment_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where texts start, and where ASCII white space follows a character that is no white space."""
    space = IS_SPACE[data]
    at = np.flatnonzero(space[1:] & ~space[:-1]) + 1
    wide = np.flatnonzero(data[at - 1] >= 0x80)
    two = data[at[wide] - 2].astype(np.int64) << 8 | data[at[wide] - 1]
    three = data[at[wide] - 3].astype(np.int64) << 16 | two
    starts = np.zeros(len(data) + 1, bool)
    starts[np.delete(at, wide[np.isin(two, WIDE_SPACES) | np.isin(three, WIDE_SPACES)])] = True
    starts[offsets] = True
    return np.flatnonzero(starts[:-1])


class SegmentTable:
    """The ids of every segment met so far, one after the other in a flat array."""

    def __init__(self, encode: Callable[[list[str]], list[list[int]]]):
        self.encode = encode
        self.clear()

    def clear(self) -> None:
        self.number: dict[str, int] = {}
        self.starts, self.ids = np.zeros(1, np.int64), np.zeros(0, np.int32)

    def encoded(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in a row, and how many each text has; texts are given as ``text_slices`` does."""
        if len(self.number) > MOST_SEGMENTS:
            self.clear()
        first = segment_starts(data, offsets)
        bounds = pa.py_buffer(np.append(first, len(data)).astype(np.int64))
        each = pa.Array.from_buffers(pa.large_string(), len(first), [None, bounds, pa.py_buffer(data)]).dictionary_encode()
        segments = each.dictionary.to_numpy(zero_copy_only=False).tolist()
        rows = np.fromiter((self.number.get(s, -1) for s in segments), np.int64, len(segments))
        new = np.flatnonzero(rows < 0)
        if len(new):
            fresh = [segments[i] for i in new]
            found = self.encode(fresh)
            self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(found), np.int32)])
            self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum([len(ids) for ids in found])])
            rows[new] = np.arange(len(self.number), len(self.number) + len(new))
            self.number.update(zip(fresh, rows[new].tolist()))
        rows = rows[each.indices.to_numpy()]
        starts, sizes = self.starts[rows], self.starts[rows + 1] - self.starts[rows]
        ends = np.cumsum(sizes)
        ids = self.ids[np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)]
        return ids, np.diff(np.append(0, ends)[np.searchsorted(first, offsets)])


def encoded_slices(table: SegmentTable, texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """First and end row of runs of about 1 MB of text, their ids, and the number of ids of each row."""
    for row, end, data, offsets in text_slices(texts):
        yield row, end, *table.encoded(data, offsets)
