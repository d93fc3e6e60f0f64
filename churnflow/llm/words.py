"""Fast word splitting of UTF-8 text inside tasks."""

from __future__ import annotations

import re
import unicodedata

#: Maps A-Z to a-z and every other ASCII character that is no digit or small letter to a space.
LOWER_WORDS = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))


def lower_words(text: bytes | None) -> list[bytes]:
    """The text's runs of digits, letters and non-ASCII characters, with A-Z in lower case; none for null."""
    return text.translate(LOWER_WORDS).split() if text else []


#: Spaces and punctuation beyond ASCII.
BREAKS = re.compile("[" + "".join(chr(c) for c in range(128, 0x20000) if unicodedata.category(chr(c))[0] in "PZ") + "]")


def short_words(text: bytes | None, width: int) -> list[bytes]:
    """Words as from ``lower_words``, also split at other Unicode spaces and punctuation, and longer ones in pieces.

    Pieces have ``width`` bytes at most and end between characters. Together
    they are the whole word, so scripts without spaces are read to the end.
    """
    if text and not text.isascii():
        text = BREAKS.sub(" ", text.decode("utf-8", "surrogateescape")).encode("utf-8", "surrogateescape")
    return [piece for word in lower_words(text) for piece in ((word,) if len(word) <= width else _pieces(word, width))]


def _pieces(word: bytes, width: int) -> list[bytes]:
    pieces, start = [], 0
    while len(word) - start > width:
        end = start + width
        while end > start + width - 3 and 0x80 <= word[end] < 0xC0:
            end -= 1
        pieces.append(word[start:end])
        start = end
    return [*pieces, word[start:]]
