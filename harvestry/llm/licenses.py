"""Finding licence wording in texts by templates.

A template names wording that must stand exactly so, regions that may be missing
and regions that may hold other words. It is compiled into an automaton over
words, which accepts a stretch of text only if all its mandatory wording is there
and nothing else stands between. Every template opens with mandatory words; the
automaton is started wherever a text holds these.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harvestry.llm.license_templates import NOTICES, PHRASES
from harvestry.llm.lower_words import spaced
from harvestry.llm.rows import field

MARKS = re.compile(r"(\[|\]|\{\d+\})")
OTHER = b""  # stands for every word that a template doesn't name
OPENING = 3  # most words by which starts are looked up


class Automaton:
    """Accepts the wording of a template, as words in lower case.

    States are numbered along the template. ``words`` leads from one to the next
    by a certain word, ``any_word`` by any, and ``skips`` without a word. Sets of
    states that texts reach are kept with what follows them, so that each word
    of a text costs one look-up.
    """

    def __init__(self, template: str):
        self.words, self.any_word, self.skips = {}, set(), {}
        end, open_regions, opening, fixed = 0, [], [], True
        for part in MARKS.split(template):
            if part == "[":
                open_regions.append(end)
                fixed = False
            elif part == "]":
                self.skips.setdefault(open_regions.pop(), set()).add(end)
            elif MARKS.fullmatch(part):
                free = range(end, end + int(part[1:-1]))
                end = free.stop
                self.any_word.update(free)
                for state in free:
                    self.skips.setdefault(state, set()).add(end)
                fixed = False
            else:
                for word in spaced(part).split():
                    self.words[end] = word
                    end += 1
                    if fixed:
                        opening.append(word)
        if not opening or open_regions:
            raise ValueError(f"a template must open with a mandatory word and close its regions: {template}")
        self.opening = b" ".join(opening[:OPENING])
        self.end, self.known = end, frozenset(self.words.values())
        self.start = self._with_skips({0})
        self.steps: dict[frozenset, dict[bytes, frozenset]] = {}

    def _with_skips(self, states: set[int]) -> frozenset:
        found, new = set(states), list(states)
        while new:
            further = self.skips.get(new.pop(), set()) - found
            found |= further
            new += further
        return frozenset(found)

    def _step(self, states: frozenset, word: bytes) -> frozenset:
        return self._with_skips({s + 1 for s in states if s in self.any_word or self.words.get(s) == word})

    def match(self, words: list[bytes], start: int) -> int | None:
        """Where the longest accepted stretch from ``start`` ends, exclusive."""
        states, found = self.start, None
        for at in range(start, len(words) + 1):
            if self.end in states:
                found = at
            if not states or at == len(words):
                break
            word = words[at] if words[at] in self.known else OTHER
            following = self.steps.setdefault(states, {})
            if word not in following:
                following[word] = self._step(states, word)
            states = following[word]
        return found


@dataclass(frozen=True)
class Template:
    name: str
    label: str
    wording: str


TEMPLATES = [Template(phrase, label, phrase) for phrase, label in PHRASES.items()] + [
    Template(f"{label} notice {i}", label, wording) for i, (label, wording) in enumerate(NOTICES)]

FOUND = "n_words long, licenses array<struct<template: string, label: string, start: long, end: long>>, score double"


def matches(text: str | None, compiled: dict[bytes, list[tuple[Template, Automaton]]]) -> tuple[int, list[dict], float]:
    """The number of words, all matches by start, and the share of words that lie in one."""
    words = spaced(text).split()
    line = b" %b " % b" ".join(words)
    found = []
    for opening, automata in compiled.items():
        wanted = b" %b " % opening
        place = line.find(wanted)
        number, counted = 0, 0
        while place >= 0:
            number += line.count(b" ", counted, place)
            counted = place
            for template, automaton in automata:
                end = automaton.match(words, number)
                if end is not None:
                    found.append((number, end, template.name, template.label))
            place = line.find(wanted, place + 1)
    found.sort()
    covered = reached = 0
    for start, end, _, _ in found:
        covered += max(end - max(start, reached), 0)
        reached = max(reached, end)
    return len(words), [{"template": n, "label": l, "start": s, "end": e} for s, e, n, l in found], covered / max(len(words), 1)


def scan_licenses(documents: DataFrame, templates: list[Template] = TEMPLATES, key: str = "doc_id",
                  text: str = "text") -> DataFrame:
    """One row per document: its key, n_words, licenses and score.

    ``licenses`` lists every place where a template's wording stands, by its
    first and (exclusive) last word, counted from 0; matches may overlap.
    ``score`` is the share of the words that lie in one. Null and empty texts
    have none and score 0; repeated rows and null keys stay, other columns are ignored.
    """
    compiled = {}
    for template in templates:
        automaton = Automaton(template.wording)
        compiled.setdefault(automaton.opening, []).append((template, automaton))

    @F.pandas_udf(FOUND)
    def scan(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([matches(t, compiled) for t in texts], columns=["n_words", "licenses", "score"])

    return documents.select(field(key), scan(field(text)).alias("found")).select(field(key), "found.*")
