"""Find licence notices in documents with templates compiled to token automata."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

#: Phrases that name a licence by themselves.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

REDISTRIBUTION = (
    "redistribution and use in source and binary forms with or without modification are permitted provided that the following"
    " conditions are met [1|a] {redistributions|redistribution} of source code must retain the above copyright notice this list of"
    " conditions and the following disclaimer [2|b] {redistributions|redistribution} in binary form must reproduce the above copyright"
    " notice this list of conditions and the following disclaimer in the documentation and or other materials provided with the"
    " distribution "
)
ADVERTISING = (
    "[3|c] all advertising materials mentioning features or use of this software must display the following {acknowledgement|acknowledgment}"
    " this product includes software developed by {20} "
)
ENDORSEMENT = " be used to endorse or promote products derived from this software without specific prior written permission "
NAME_CLAUSES = [
    "[3|4|c|d] neither the {name|names} of {12} nor the names of [its|their|any|the] contributors may" + ENDORSEMENT,
    "[3|4|c|d] the {name|names} of {12} may not" + ENDORSEMENT,
]
DISCLAIMER = (
    "this software is provided by {12} as is and any express or implied warranties including but not limited to the implied warranties"
    " of merchantability and fitness for a particular purpose are disclaimed in no event shall {12} be liable for any direct indirect"
    " incidental special exemplary or consequential damages including but not limited to procurement of substitute goods or services"
    " loss of use data or profits or business interruption however caused and on any theory of liability whether in contract strict"
    " liability or tort including negligence or otherwise arising in any way out of the use of this software even if advised of the"
    " possibility of such {damage|damages}"
)

#: Notices as licences word them. [..] may be left out; {a|b} stands for one of its choices and
#: {n} for up to n words of any kind; all other wording must match. Licences that are their own
#: notice are written out to their last sentence, so a text with altered conditions isn't one.
TEMPLATES = [
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"
            " and associated documentation files [the software] to deal in the software without restriction"
            " including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies"
            " of the software and to permit persons to whom the software is furnished to do so subject to the following conditions"
            " the above copyright notice and this permission notice [including the next paragraph] shall be included in all copies"
            " or substantial portions of the software the software is provided as is without warranty of any kind express or implied"
            " including but not limited to the warranties of merchantability fitness for a particular purpose and {noninfringement|non infringement}"
            " in no event shall {12} be liable for any claim damages or other liability whether in an action of contract tort or"
            " otherwise arising from out of or in connection with the software or the use or other dealings in the software"),
    ("mit", "{licensed|released|distributed|available|published} under [the terms of] the {mit|expat|x11} {license|licence}"),
    ("apache-2", "{licensed|released|distributed|available} under the [terms of the] apache {license|licence} {2|version 2|v 2|v2} [0]"),
    *[("bsd", REDISTRIBUTION + clauses + DISCLAIMER)
      for clauses in ["", *NAME_CLAUSES, ADVERTISING, *[ADVERTISING + clause for clause in NAME_CLAUSES]]],
    ("gpl-2", "{licensed|released|distributed|redistribute it and or modify it} under the [terms of the] gnu general public"
              " {license|licence} [as published by the free software foundation] [either] {version 2|v 2|v2} [0]"),
    ("gpl-3", "{licensed|released|distributed|redistribute it and or modify it} under the [terms of the] gnu general public"
              " {license|licence} [as published by the free software foundation] [either] {version 3|v 3|v3} [0]"),
    ("lgpl", "{licensed|released|distributed|redistribute it and or modify it} under the [terms of the] gnu {lesser|library}"
             " general public {license|licence}"),
    ("agpl-3", "under the [terms of the] gnu affero general public {license|licence} {8} {version 3|v 3|v3} [0]"),
    ("mpl-2", "{subject to|licensed under|released under|distributed under|available under} the [terms of the] mozilla public"
              " {license|licence} {2 0|version 2 0|v 2 0|v2 0|version 2|v2}"),
    ("isc", "permission to use copy modify {and|or|and or} distribute this software for any purpose with or without fee is hereby granted"
            " provided that the above copyright notice and this permission notice appear in all copies the software is provided as is"
            " and {12} {disclaims|disclaim} all warranties with regard to this software including all implied warranties of"
            " merchantability and fitness in no event shall {12} be liable for any special direct indirect or consequential damages or"
            " any damages whatsoever resulting from loss of use data or profits whether in an action of contract negligence or other"
            " tortious action arising out of or in connection with the use or performance of this software"),
    ("cc-by-nc", "{licensed|released|available} under [a|the] {cc|creative commons} {by|attribution} {nc|noncommercial|non commercial}"),
    ("cc-by-sa", "{licensed|released|available} under [a|the] {cc|creative commons} {by|attribution} {sa|sharealike|share alike}"),
    ("cc-by", "{licensed|released|available} under [a|the] {cc by|creative commons attribution} {4 0|3 0|2 0|v4 0|v3 0|v2 0|license|licence}"),
    ("cc0", "{dedicated to the public domain|released} under [the] {cc0|creative commons zero}"),
]

ANY = None


class NoticeAutomaton:
    """All templates as one automaton over words, made deterministic as texts need it."""

    def __init__(self, templates: list[tuple[str, str]]):
        self.names = [name for name, _ in templates]
        self.moves: list[list[tuple[bytes | None, int]]] = []
        self.free: list[list[int]] = []
        self.ends: dict[int, int] = {}
        starts = []
        for number, (_, template) in enumerate(templates):
            at = self._state()
            starts.append(at)
            for part in re.findall(r"\[[^]]*\]|\{[^}]*\}|[^\s\[\]{}]+", template):
                at = self._add(at, part)
            self.ends[at] = number
        self.start = self._closure(starts)
        self.known: dict[frozenset[int], tuple[dict, tuple[int, ...]]] = {}
        self.first = {word for state in self.start for word, _ in self.moves[state]}

    def _state(self) -> int:
        self.moves.append([])
        self.free.append([])
        return len(self.moves) - 1

    def _add(self, at: int, part: str) -> int:
        """Continue a template at state ``at`` with one word or one marked region."""
        after = self._state()
        if part[0] == "{" and part[1:-1].isdigit():
            for _ in range(int(part[1:-1])):
                self.free[at].append(after)
                step = self._state()
                self.moves[at].append((ANY, step))
                at = step
            self.free[at].append(after)
            return after
        if part[0] == "[":
            self.free[at].append(after)
        for choice in part.strip("[]{}").split("|"):
            words, state = choice.split(), at
            for i, word in enumerate(words):
                step = after if i == len(words) - 1 else self._state()
                self.moves[state].append((word.encode(), step))
                state = step
        return after

    def _closure(self, states: list[int]) -> frozenset[int]:
        found, waiting = set(states), list(states)
        while waiting:
            for state in self.free[waiting.pop()]:
                if state not in found:
                    found.add(state)
                    waiting.append(state)
        return frozenset(found)

    def _of(self, states: frozenset[int]) -> tuple[dict, tuple[int, ...]]:
        if states not in self.known:
            self.known[states] = {}, tuple(sorted(self.ends[s] for s in states if s in self.ends))
        return self.known[states]

    def _step(self, states: frozenset[int], word: bytes) -> frozenset[int]:
        moves = self._of(states)[0]
        listed = {w for s in states for w, _ in self.moves[s]}
        key = word if word in listed else ANY  # so that unknown words don't add moves
        if key not in moves:
            moves[key] = self._closure([t for s in states for w, t in self.moves[s] if w is ANY or w == key])
        return moves[key]

    def matches(self, words: list[bytes]) -> list[tuple[int, int, int]]:
        """(template, first word, word after the last) from every start; the longest for each."""
        found = []
        first = self.first
        for start in [i for i, word in enumerate(words) if word in first]:
            states, at, longest = self.start, start, {}
            while states and at < len(words):
                states = self._step(states, words[at])
                at += 1
                for template in self._of(states)[1]:
                    longest[template] = at
            found += [(template, start, end) for template, end in longest.items()]
        return found


def license_notices(docs: DataFrame) -> DataFrame:
    """Licence notices of every document: doc_id, n_words, notices and covered.

    ``notices`` is an array of (label, phrase, first, after): the licence, whether the match is
    one of PHRASES or a whole notice of TEMPLATES, and its words, counted from 0. ``covered``
    is how many of the text's words belong to any of them. Texts are lower-cased (A-Z) and
    compared word by word. Null and empty texts have no words and no notices.
    """
    templates = [(label, phrase) for phrase, label in PHRASES.items()] + TEMPLATES
    automaton = NoticeAutomaton(templates)

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                words = WORD.findall((text or "").encode("utf-8", "surrogatepass").lower())
                found = sorted(automaton.matches(words), key=lambda m: (m[1], m[2], m[0]))
                covered = until = 0
                for _, first, after in found:
                    covered += max(0, after - max(first, until))
                    until = max(until, after)
                notices = [{"label": automaton.names[t], "phrase": t < len(PHRASES), "first": a, "after": b} for t, a, b in found]
                rows.append((doc_id, len(words), notices, covered))
            yield pd.DataFrame(rows, columns=["doc_id", "n_words", "notices", "covered"])

    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", "text").mapInPandas(
        scan, f"doc_id {kind}, n_words long, notices array<struct<label string, phrase boolean, first long, after long>>, covered long"
    )
