"""Extract the article of web pages with a graphical model over each page's elements."""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator
from functools import cache
from importlib.resources import files

import pandas as pd
from pyspark.sql import DataFrame

#: Elements whose content isn't text of the page.
RAW = {"script", "style", "title", "textarea", "noscript", "template", "svg", "iframe"}
#: Elements whose content never belongs to an article, save for blocks if the end tag is missing.
CONTROLS = {"button", "select", "optgroup", "option"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Elements that stand in a line of text; all others begin a block.
INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike"
             " strong sub sup time tt u var wbr input".split())  # fmt: skip
#: Elements that end with the next of their kind, and within what.
SIBLINGS = {"li": {"ul", "ol", "menu"}, "dt": {"dl"}, "dd": {"dl"}, "tr": {"table"}, "td": {"tr", "table"}, "th": {"tr", "table"}, "option": {"select"}}
KIN = {"dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"tr", "td", "th"}}

#: Elements that tell what they stand in.
TELLING = {"h1", "article", "main", "nav", "footer", "aside"}

TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>|<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)(?:>|\Z)",
    re.S,
)
ATTRIBUTE = re.compile(r"(class|id|role|data-main|data-rest)(?:\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s\"'>]+))?", re.I)
NAME = re.compile(r"[a-z]+")
SPACE = re.compile(r"[ \t\n\r\f\v ]+")


class Element:
    """An element of a page; ``parent`` is its number, -1 for the page itself. A ``control`` is never article."""

    __slots__ = ("tag", "parent", "names", "label", "control", "chars", "linked")

    def __init__(self, tag: str, parent: int, names: list[str], label: bool | None, control: bool = False):
        self.tag, self.parent, self.names, self.label, self.control = tag, parent, names, label, control
        self.chars = self.linked = 0


def self_closed(attributes: str) -> bool:
    """Whether a tag ends with a slash that isn't the end of an unquoted value."""
    last = re.split(r"[\s\"']", attributes)[-1]
    return last.endswith("/") and "=" not in last


def parse(page: str) -> tuple[list[Element], list[list[tuple[int, str]]]]:
    """The page's elements, parents first, and its blocks as (element, text) parts in page order."""
    elements, blocks = [Element("page", -1, [], False)], [[]]
    stack, open_tags = [0], Counter()
    links = at = 0
    endless, ended = set(), set()

    def add_text(text: str) -> None:
        if text:
            text = html.unescape(text)
            blocks[-1].append((stack[-1], text))
            if elements[stack[-1]].control:
                return
            size = len(text.strip())
            elements[stack[-1]].chars += size
            elements[stack[-1]].linked += size if links else 0

    def close(count: int) -> None:
        for number in stack[len(stack) - count :]:
            open_tags[elements[number].tag] -= 1
        del stack[len(stack) - count :]

    def depth(tags: set[str], until: set[str]) -> int:
        """How many open elements end if the innermost of ``tags`` does; 0 if it is beyond ``until``."""
        if any(open_tags[t] for t in tags):
            for count, number in enumerate(reversed(stack), 1):
                if elements[number].tag in tags:
                    return count
                if elements[number].tag in until:
                    return 0
        return 0

    while match := TAG.search(page, at):
        add_text(page[at : match.start()])
        at = match.end()
        tag = (match[2] or match[5] or "").lower()
        if not tag:
            continue
        block = tag not in INLINE
        if block:
            blocks.append([])
        if match[1] or match[4]:
            if tag == "a":
                links = max(0, links - 1)
            elif open_tags[tag]:
                count = depth({tag}, set())
                if tag in CONTROLS:
                    ended.add(stack[-count])
                close(count)
            continue
        if tag == "svg" and (tag in endless or self_closed(match[3] or match[6] or "")):
            continue
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}\b[^>]*>?", re.I).search(page, at)
            if tag == "svg" and not end:
                endless.add(tag)
                continue
            at = end.end() if end else len(page)
            continue
        if tag == "br":
            add_text(" ")
        if tag in VOID:
            continue
        names, label = [], None
        for key, value in ATTRIBUTE.findall(match[3] or match[6] or ""):
            key = key.lower()
            if key in ("data-main", "data-rest"):
                label = key == "data-main"
            else:
                names += NAME.findall(value.lower())
        if tag == "a":
            links += 1
        if not block and not names:
            continue
        if tag in SIBLINGS:
            close(depth(KIN.get(tag, {tag}), SIBLINGS[tag]))
        elif block and tag not in CONTROLS:
            close(depth({"p"}, {"table", "button"}))
        control = tag in CONTROLS or not block and elements[stack[-1]].control
        elements.append(Element(tag, stack[-1], names, label, control))
        open_tags[tag] += 1
        stack.append(len(elements) - 1)
    add_text(page[at:])
    for number, element in enumerate(elements[1:], 1):
        if elements[element.parent].control:
            if element.parent in ended:
                element.control, element.chars, element.linked = True, 0, 0
                ended.add(number)
            element.parent = elements[element.parent].parent
    return elements, blocks


def traits(elements: list[Element]) -> list[list[str]]:
    """What the model knows of each element: its tag, class and id words, share of links, and what stands right in it."""
    chars, linked = [e.chars for e in elements], [e.linked for e in elements]
    for number in range(len(elements) - 1, 0, -1):
        chars[elements[number].parent] += chars[number]
        linked[elements[number].parent] += linked[number]
    inside: list[dict[str, None]] = [{} for _ in elements]
    for e in elements[1:]:
        if e.tag in TELLING:
            inside[e.parent][f"holds {e.tag}"] = None
    return [
        [f"tag {e.tag}", "links" if 2 * li > c else "text" if c else "empty", *dict.fromkeys(f"name {n}" for n in e.names), *held]
        for e, c, li, held in zip(elements, chars, linked, inside, strict=True)
    ]


class PageModel:
    """Which elements belong to the article: traits of each, and the tie to its parent.

    States are 0 (rest of the page) and 1 (article). A tree of elements makes exact inference
    cheap: sums go from the leaves up and from the page down, once each.
    """

    def __init__(self, pages: list[str], smoothing: float = 0.02):
        seen, ties, totals = (Counter(), Counter()), Counter(), Counter()
        for page in pages:
            elements, _ = parse(page)
            states: list[int] = []
            for element, own in zip(elements, traits(elements), strict=True):
                if element.control:
                    states.append(0)
                    continue
                above = states[element.parent] if element.parent >= 0 else 0
                state = above if element.label is None else int(element.label)
                states.append(state)
                ties[above, state] += 1
                totals[state] += 1
                seen[state].update(own)
        self.weights = {
            trait: tuple(math.log((seen[s][trait] + smoothing) / (totals[s] + 2 * smoothing)) for s in (0, 1))
            for trait in sorted({*seen[0], *seen[1]})
        }
        self.tie = [[(ties[a, b] + smoothing) / (ties[a, 0] + ties[a, 1] + 2 * smoothing) for b in (0, 1)] for a in (0, 1)]

    def marginals(self, elements: list[Element]) -> list[float]:
        """Each element's probability of belonging to the article."""
        own = []
        for known in traits(elements):
            rest = sum(self.weights[t][0] for t in known if t in self.weights)
            main = sum(self.weights[t][1] for t in known if t in self.weights)
            most = max(rest, main)
            own.append([math.exp(rest - most), math.exp(main - most)])
        own[0][1] = 0.0
        (a, b), (c, d) = self.tie
        sent = [(1.0, 1.0)] * len(elements)
        for number in range(len(elements) - 1, 0, -1):
            if elements[number].control:  # known, and says nothing of what it stands in
                continue
            rest, main = own[number]
            up = a * rest + b * main, c * rest + d * main
            sent[number] = up[0] / (up[0] + up[1]), up[1] / (up[0] + up[1])
            above = own[elements[number].parent]
            above[0] *= sent[number][0]
            above[1] *= sent[number][1]
            if (size := above[0] + above[1]) < 1e-100:
                above[0] /= size
                above[1] /= size
        found = [0.0] * len(elements)
        for number in range(1, len(elements)):
            if elements[number].control:
                continue
            main, (rest_sent, main_sent) = found[elements[number].parent], sent[number]
            above = (1 - main) / max(rest_sent, 1e-300), main / max(main_sent, 1e-300)
            rest = own[number][0] * (above[0] * a + above[1] * c)
            main = own[number][1] * (above[0] * b + above[1] * d)
            found[number] = main / (rest + main)
        return found

    def article(self, page: str | None) -> str:
        """The article's blocks, one a line; empty if the page has none."""
        elements, blocks = parse(page or "")
        main = [p > 0.5 for p in self.marginals(elements)]
        lines = (SPACE.sub(" ", "".join(text for number, text in block if main[number])).strip(" ") for block in blocks)
        return "\n".join(line for line in lines if line)


@cache
def default_model() -> PageModel:
    """The model trained on the labelled pages that come with this package."""
    pages = files(__package__).joinpath("labelled_pages.html").read_text(encoding="utf-8")
    return PageModel(pages.split('<hr class="page">'))


def extract_articles(pages: DataFrame, model: PageModel | None = None) -> DataFrame:
    """page_id, url and the text of each page's article.

    Character references are decoded, white space inside a block becomes one space, and blocks
    are joined by line breaks in page order. Null and empty pages have an empty text.
    """
    model = model or default_model()

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"page_id": batch["page_id"], "url": batch["url"], "text": [model.article(page) for page in batch["html"]]})

    kinds = dict(pages.dtypes)
    return pages.select("page_id", "url", "html").mapInPandas(extract, f"page_id {kinds['page_id']}, url string, text string")
