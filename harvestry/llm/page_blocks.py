"""Web pages as sequences of leaf blocks: runs of text with no block element inside."""

from __future__ import annotations

import re
from dataclasses import dataclass
from html import unescape

BLOCK_TAGS = frozenset("""address article aside blockquote body button caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html label legend li main menu nav ol option p pre section
    select summary table tbody td tfoot th thead tr ul""".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
NEVER_TEXT = frozenset(("iframe", "textarea", "title"))
UNSEEN_TAGS = frozenset("iframe noscript object script style svg template textarea title".split())
# Start tags that end an open element of the same group, as browsers do.
CLOSES = {tag: frozenset(("p",)) for tag in BLOCK_TAGS - {"button", "label", "option", "select"}}
CLOSES |= {"li": frozenset(("li", "p")), "dt": frozenset(("dt", "dd", "p")), "dd": frozenset(("dt", "dd", "p")),
           "tr": frozenset(("tr", "td", "th", "p")), "td": frozenset(("td", "th", "p")), "th": frozenset(("td", "th", "p")),
           "option": frozenset(("option",))}
HOLDERS = frozenset("ul ol dl table td th div section article aside main nav header footer form body blockquote".split())

# A tag's attributes end at the first ">" outside quotes, and quotes count only right after "=". Where a quote is never
# closed, the tag ends at the next ">".
_VALUE = r"""\s*+=\s*+(?:"[^"]*+"|'[^']*+'|(?!["'])[^\s>]*+)"""
TAG = re.compile(rf"<(/?)([a-zA-Z][^\s/>]*+)((?:[\s/]*+[^\s/>][^\s/>=]*+(?:{_VALUE})?+)*+)[\s/]*+>")
LOOSE_TAG = re.compile(r"<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)>")
COMMENT = re.compile(r"<!--(?:-?>|.*?(?:--!?>|\Z))|<(?:[!?]|/[^a-zA-Z>])[^>]*+(?:>|\Z)|</>", re.DOTALL)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|$)|display\s*:\s*none|aria-hidden\s*=\s*["']?true""", re.IGNORECASE)
NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass
class Block:
    text: str
    around: frozenset[str]  # tags of all elements around it, and words of their classes, ids and roles
    parent: str  # the nearest block element's tag
    linked: int  # characters inside links


def marks(tag: str, attributes: str) -> frozenset[str]:
    """What an element tells about the text in it."""
    if not attributes:
        return frozenset((tag,))
    names = " ".join("".join(m) for m in NAMES.findall(attributes))
    words = {f".{w.lower()}" for w in NAME_WORD.findall(names)}
    return frozenset({tag, *words, *(("hidden",) if HIDDEN.search(attributes) else ())})


class Elements:
    """The open elements around a place in a page.

    Each knows what all elements around it tell together, and the places of
    every tag are kept, so that no step takes longer in deeply nested pages.
    """

    def __init__(self):
        self.open: list[tuple[str, frozenset[str], str, bool]] = [("", frozenset(), "", False)]  # tag, marks, block, in a link
        self.places: dict[str, list[int]] = {}
        self.holders = [0]

    def start(self, tag: str, attributes: str) -> None:
        ends = max((self.places[t][-1] for t in CLOSES.get(tag, ()) if self.places.get(t)), default=0)
        if ends >= self.holders[-1] and ends:
            self.cut(ends)
        _, around, block, linked = self.open[-1]
        new = marks(tag, attributes)
        self.places.setdefault(tag, []).append(len(self.open))
        if tag in HOLDERS:
            self.holders.append(len(self.open))
        self.open.append((tag, around if new <= around else around | new, tag if tag in BLOCK_TAGS else block, linked or tag == "a"))

    def end(self, tag: str) -> None:
        if self.places.get(tag):
            self.cut(self.places[tag][-1])

    def cut(self, place: int) -> None:
        while len(self.open) > place:
            tag = self.open.pop()[0]
            self.places[tag].pop()
            if tag in HOLDERS:
                self.holders.pop()


def leaf_blocks(html: str) -> list[Block]:
    """The blocks of a page in page order, white space tidied, references decoded, empty ones left out.

    Tags left open, closed twice or cut off are taken as browsers take them;
    scripts, styles and other elements whose text isn't shown have no blocks. Of
    such an element without an end tag, only scripts and styles hide the rest of
    the page. The time grows in proportion to the page.
    """
    blocks: list[Block] = []
    elements = Elements()
    runs: list[str] = []
    never_ended: set[str] = set()
    last_end = html.rfind(">")
    linked = at = 0

    def flush() -> None:
        nonlocal linked
        text = " ".join("".join(runs).split())
        if text:
            _, around, block, _ = elements.open[-1]
            blocks.append(Block(text, around, block, min(linked, len(text))))
        runs.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        if text:
            runs.append(unescape(text) if "&" in text else text)
            if elements.open[-1][3]:
                linked += len(runs[-1])

    text_from = 0
    while (at := html.find("<", at)) >= 0:
        found = COMMENT.match(html, at) or (at < last_end and (TAG.match(html, at) or LOOSE_TAG.match(html, at))) or None
        if not found:
            at += 1
            continue
        add(html[text_from:at])
        at = text_from = found.end()
        if found.re is COMMENT:
            continue
        closing, tag, attributes = found[1], found[2].lower(), found[3]
        if tag in BLOCK_TAGS:
            flush()
        elif tag == "br":
            runs.append(" ")
        if tag == "head":  # its end tag may be missing, and whatever it holds unseen has a tag of its own
            continue
        if closing:
            elements.end(tag)
        elif tag in UNSEEN_TAGS:
            if not html.endswith("/>", 0, at) and tag not in never_ended:
                end = re.compile(rf"</{tag}(?=[\s/>])[^>]*+>", re.IGNORECASE).search(html, at)
                if end:
                    at = text_from = end.end()
                elif tag in ("script", "style"):
                    at = text_from = len(html)
                else:
                    never_ended.add(tag)
            if tag in never_ended and tag in NEVER_TEXT:
                next_tag = html.find("<", at)
                at = text_from = next_tag if next_tag >= 0 else len(html)
        elif tag not in VOID_TAGS:
            elements.start(tag, attributes)
    add(html[text_from:])
    flush()
    return blocks
