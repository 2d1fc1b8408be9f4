"""Word splitting and text normalization, shared by the operators that ignore case and punctuation.

A word is a run of ASCII letters, ASCII digits and non-ASCII characters.
"""

import re

import numpy as np

WORD = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")

_NORMALIZE_TABLE = bytes(
    byte if WORD.match(chr(byte)) else ord(" ") for byte in range(256)
).lower()
_NORMALIZE_KEEP_NEWLINES_TABLE = _NORMALIZE_TABLE[:10] + b"\n" + _NORMALIZE_TABLE[11:]


def split_words(text: bytes) -> list[bytes]:
    """Split UTF-8 text into words, lowercasing ASCII letters only."""
    return text.translate(_NORMALIZE_TABLE).split()


def normalize_lines(text: str) -> list[bytes]:
    """Return each line as UTF-8 words joined by single spaces, lowercasing both ASCII and non-ASCII letters."""
    normalized = np.frombuffer(
        text.lower().encode().translate(_NORMALIZE_KEEP_NEWLINES_TABLE), np.uint8
    )
    keep_mask = normalized != ord(" ")
    keep_mask[1:] |= keep_mask[:-1]
    return [line.strip() for line in normalized[keep_mask].tobytes().split(b"\n")]
