"""ASCII-aware splitting of UTF-8 texts into words, on bytes."""

from __future__ import annotations

import string

UPPER, LOWER = string.ascii_uppercase.encode(), string.ascii_lowercase.encode()


def word_table(word_bytes: bytes) -> bytes:
    """For ``split_words``: lower-cases A-Z and blanks every ASCII byte that is not in ``word_bytes``.

    Bytes of other characters always belong to words.
    """
    blanks = bytes(b for b in range(128) if b not in word_bytes and b not in UPPER)
    return bytes.maketrans(UPPER + blanks, LOWER + b" " * len(blanks))


LETTERS = word_table(LOWER)
LETTERS_AND_DIGITS = word_table(LOWER + string.digits.encode())


def split_words(text: bytes | None, table: bytes) -> list[bytes]:
    """The words of a text in UTF-8; none for null."""
    return text.translate(table).split() if text else []
