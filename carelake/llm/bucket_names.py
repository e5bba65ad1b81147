"""Names of text windows by repeated bucket refinement.

Every byte position starts in the bucket of its first eight bytes. A bucket is
refined by pairing its name with the name of the bucket found at a later
offset, and the refined names are reused for the next, longer step: 8, 16, 32,
64, 128 and then the full window length. Two windows end in the same bucket if
and only if their bytes are equal (up to a 64-bit name collision).

The same names choose one *anchor* per window: the position inside it whose
32-byte bucket has the smallest name. The choice depends on the window's bytes
alone, so equal windows in different documents have their anchor at the same
offset. Consecutive windows mostly share an anchor, so a document is described
by few *runs* of windows instead of one row per byte.
"""

from __future__ import annotations

import numpy as np

ANCHOR_BYTES = 32
POSITION_BITS = np.uint64(30)
_MULTIPLY_FIRST = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLY_LATER = np.uint64(0xC2B2AE3D27D4EB4F)
_MULTIPLY_BOTH = np.uint64(0x165667B19E3779F9)


def refine(first: np.ndarray, later: np.ndarray) -> np.ndarray:
    """Names of the buckets (first, later): equal pairs get equal names."""
    name = first * _MULTIPLY_FIRST
    name ^= name >> np.uint64(32)
    name += later * _MULTIPLY_LATER
    name ^= name >> np.uint64(29)
    name *= _MULTIPLY_BOTH
    name ^= name >> np.uint64(32)
    return name


def _names(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Names of all ``ANCHOR_BYTES``-byte and of all ``length``-byte windows of data."""
    size = 8
    name = np.ndarray(len(data) - 7, "<u8", buffer=data, strides=(1,)).copy()
    anchors = name
    while size * 2 <= length:
        name = refine(name[:-size], name[size:])
        size *= 2
        if size == ANCHOR_BYTES:
            anchors = name
    if size < length:
        rest = length - size
        name = refine(name[:-rest], name[rest:])
    return anchors, name


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` consecutive values."""
    size = 1
    while size * 2 <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def window_runs(data: np.ndarray, offsets: np.ndarray, length: int) -> dict[str, np.ndarray]:
    """Runs of consecutive windows with a common anchor, in documents laid end to end.

    ``offsets`` has the documents' limits in ``data`` (one more than there are
    documents). Windows never cross a limit. Per run: ``doc`` (index),
    ``start`` (of its first window, in the document), ``windows`` (how many),
    ``anchor`` (name of the anchor's bucket), ``ahead`` (bytes from the start to
    the anchor), ``first`` and ``last`` (names of its first and last window).
    """
    begins, ends = offsets[:-1], offsets[1:]
    if len(data) < length:
        none = np.zeros(0, np.int64)
        return {"doc": none, "start": none, "windows": none, "anchor": none, "ahead": none, "first": none, "last": none}
    anchors, names = _names(data, length)
    places = np.arange(len(anchors), dtype=np.uint64)
    low = (np.uint64(1) << POSITION_BITS) - np.uint64(1)
    at = _smallest((anchors & ~low) | places, length - ANCHOR_BYTES + 1) & low
    starts = np.union1d(np.flatnonzero(at[1:] != at[:-1]) + 1, begins[ends - begins >= length])
    docs = np.searchsorted(offsets, starts, "right") - 1
    last_start = ends[docs] - length
    inside = starts <= last_start
    until = np.minimum(np.append(starts[1:], len(names)) - 1, last_start)
    starts, docs, until = starts[inside], docs[inside], until[inside]
    anchor_at = at[starts].astype(np.int64)
    return {"doc": docs, "start": starts - begins[docs], "windows": until - starts + 1,
            "anchor": anchors[anchor_at].view(np.int64), "ahead": anchor_at - starts,
            "first": names[starts].view(np.int64), "last": names[until].view(np.int64)}


def all_windows(data: np.ndarray, length: int) -> np.ndarray:
    """The name of every ``length``-byte window of one piece of text."""
    return _names(data, length)[1].view(np.int64)
