"""Texts as words between single-byte delimiters, so that whole batches are read at once."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa

#: What becomes of each byte: all beyond ASCII stay, letters and digits turn to lower case, the rest to blanks.
LETTERS_AND_DIGITS = bytes(b if b > 127 else ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(256))
#: The same with digits as blanks.
LETTERS = LETTERS_AND_DIGITS.translate(bytes(32 if chr(b).isdigit() and b < 128 else b for b in range(256)))
#: Never stands in a delimited text, so it can mark where one ends.
TEXT_END = b"\0"


def delimited(texts: pa.Array, kept: bytes) -> pa.Array:
    """All texts of an Arrow array with each byte replaced as ``kept`` says; nulls stay."""
    valid, offsets, data = texts.buffers()
    changed = pa.py_buffer(data.to_pybytes().translate(kept)) if data else data
    return pa.Array.from_buffers(texts.type, len(texts), [valid, offsets, changed], offset=texts.offset)


def portions(texts: pa.Array, size: int) -> Iterator[list[bytes]]:
    """The delimited texts in order, in lists that end once they hold ``size`` bytes; null is an empty text."""
    held: list[bytes] = []
    total = 0
    for text in delimited(texts, LETTERS_AND_DIGITS).to_pylist():
        held.append((text or "").encode())
        total += len(held[-1])
        if total >= size:
            yield held
            held, total = [], 0
    if held:
        yield held
