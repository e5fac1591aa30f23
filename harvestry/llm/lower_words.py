"""Words of lower-case letters and digits, the units of phrase and n-gram matching."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

# For every byte of UTF-8: A-Z become a-z; digits, a-z and all bytes of other
# characters stay; the rest of ASCII parts words.
_KEPT = bytes(b if chr(b).isalnum() or b > 127 else 32 for b in range(256))
_LOWER = _KEPT.lower()

CHUNK = 8_000_000  # characters


def spaced(text: str | None) -> bytes:
    """The UTF-8 of ``text`` with its words in lower case and a space for every other character.

    A null text has no words.
    """
    return (text or "").encode().translate(_LOWER)


def chunks(texts: Iterable[str | None], size: int = CHUNK) -> Iterator[list]:
    """``texts`` in lists of about ``size`` characters; a longer text makes a list of its own."""
    held, length = [], 0
    for text in texts:
        held.append(text)
        length += len(text or "")
        if length >= size:
            yield held
            held, length = [], 0
    if held:
        yield held
