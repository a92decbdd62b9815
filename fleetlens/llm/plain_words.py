"""Words of a text as runs of digits, letters a-z in lower case, and anything beyond ASCII."""

from __future__ import annotations

#: Maps a byte of UTF-8 to itself, A-Z to lower case, and other ASCII characters to a space.
_TO_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def plain_words(text: bytes | None) -> list[bytes]:
    """The words of a UTF-8 text, in order; null and empty texts have none."""
    return (text or b"").translate(_TO_WORDS).split()
