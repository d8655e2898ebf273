"""Small pieces of text columns, for Python steps that make much of each text.

Spark hands Python up to 10,000 rows at once. The fields of that many files or
pages take many times the room of their text, so they are made and passed on
piece by piece: a worker then needs the same memory for any number of rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text in a piece; one longer text is a piece of its own.
PIECE_BYTES = 1 << 20


def text_pieces(batches: Iterator[pa.Array], size: int = PIECE_BYTES) -> Iterator[list[str | None]]:
    """All texts of ``batches``, in order, as lists of at most ``size`` bytes."""
    for texts in batches:
        start = held = 0
        for i, length in enumerate(pc.fill_null(pc.binary_length(texts), 0).to_pylist()):
            if i > start and held + length > size:
                yield texts.slice(start, i - start).to_pylist()
                start, held = i, 0
            held += length
        if len(texts):
            yield texts.slice(start).to_pylist()
