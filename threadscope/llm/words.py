"""Words of whole texts, cut at ASCII white space, on UTF-8 bytes.

``bytes.split()`` cuts at exactly space, tab, LF, VT, FF and CR, none of which
occurs inside a multi-byte character, so texts need no decoding.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa

SPACES = b" \t\n\x0b\x0c\r"
SLICE_BYTES = 2_000_000


def text_slices(texts: pa.Array) -> Iterator[list[bytes]]:
    """The texts of a binary array in order (null: empty), in lists of bounded
    total size."""
    block, size = [], 0
    for value in texts:
        text = value.as_py() or b""
        block.append(text)
        size += len(text)
        if size >= SLICE_BYTES:
            yield block
            block, size = [], 0
    if block:
        yield block


class Numbered(dict):
    """Numbers its keys in the order in which they are first looked up."""

    def __missing__(self, key):
        self[key] = n = len(self)
        return n
