"""Terms of UTF-8 texts: runs of letters (or letters and digits) and of any bytes beyond ASCII.

Only A-Z are lower-cased. A byte table turns all else into spaces, so a text splits in one step.
"""

from __future__ import annotations


def term_table(inside: str) -> bytes:
    """A table for ``bytes.translate``: ASCII letters lower-cased, those of ``inside`` and bytes from 128 kept, the rest spaces."""
    kept = {*range(128, 256), *inside.encode()}
    return bytes(b + 32 if 65 <= b <= 90 else b if b in kept or 97 <= b <= 122 else 32 for b in range(256))


LETTERS = term_table("")
LETTERS_AND_DIGITS = term_table("0123456789")


def terms_of(text: bytes, table: bytes) -> list[bytes]:
    return text.translate(table).split()
