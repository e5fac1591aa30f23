"""Texts as words whose encodings are independent of each other.

Tokenizers never join what stands on either side of a place where white space
follows another character. A word with the white space before it can thus be
encoded alone, and its result kept for the next time it turns up.
"""

from __future__ import annotations

import re
from collections.abc import Callable

# Characters with the Unicode property White_Space.
WHITE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"

KEPT = 400_000  # entries of a cache; about 90 MB
KEPT_LENGTH = 64


def parts_of(text: str) -> list[str]:
    """``text`` cut at every space and before every line break; the spaces go."""
    return text.replace("\n", " \n").split(" ")


class Kept(dict):
    """The results of ``make`` by string, kept for the first ``most`` short strings asked for."""

    def __init__(self, make: Callable, most: int = KEPT):
        super().__init__()
        self.make, self.most = make, most

    def __missing__(self, string: str):
        value = self.make(string)
        if len(string) <= KEPT_LENGTH and len(self) < self.most:
            self[string] = value
        return value


class Words:
    """The results of ``make`` for the words of a text, joined by ``join``.

    ``make`` gets a word with all white space before it. Almost all words
    follow one space or line break, and splitting at spaces finds them fastest;
    texts with longer runs of white space are split by a pattern.
    """

    def __init__(self, make: Callable, join: Callable, white: str = WHITE, most: int = KEPT):
        self.units = Kept(make, most)
        self.split = re.compile(f"[{white}]*[^{white}]+|[{white}]+").findall
        plain = re.compile(f"[ \n][^{white}]+(?:[{white}]+[^{white}]+)*").fullmatch
        # None, for a part whose white space runs on into the next, makes join() fail.
        self.parts = Kept(lambda part: make(unit) if plain(unit := part if part[:1] == "\n" else f" {part}") else None, most)
        self.ends_white = re.compile(f"[{white}]$").search
        self.join = join

    def __call__(self, text: str):
        first, *parts = parts_of(text)
        if not self.ends_white(first):
            try:
                return self.join([*([self.units[first]] if first else []), *map(self.parts.__getitem__, parts)])
            except TypeError:
                pass
        return self.join(list(map(self.units.__getitem__, self.split(text))))
