"""Find short licence notices in texts, misspelled ones too.

Texts and notices are compared as words joined by one space. A notice that may hold k
edits is cut into k + 1 pieces: whatever k edits do, one piece stays as it is. All pieces
of all notices are searched at once; around each find, a fuzzy regular expression with
the notice's own bound decides whether the notice stands there, and where it ends.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.plain_words import plain_words


@dataclass(frozen=True)
class Notice:
    """``text``: lower-case words joined by one space. ``edits``: characters that may be
    missing, added or replaced in it."""

    text: str
    label: str
    edits: int = 0


#: Short names leave no room for edits: one edit away from "mit license" stands "it license".
NOTICES = (
    Notice("gnu general public license", "gpl", 2),
    Notice("apache license", "apache", 1),
    Notice("cc by", "cc-by"),
    Notice("mit license", "mit"),
    Notice("mit licence", "mit"),
    Notice("permission is hereby granted free of charge to any person", "mit", 5),
    Notice("gnu lesser general public license", "lgpl", 2),
    Notice("gnu affero general public license", "agpl", 2),
    Notice("mozilla public license", "mpl", 2),
    Notice("eclipse public license", "epl", 2),
    Notice("bsd license", "bsd"),
    Notice("redistribution and use in source and binary forms", "bsd", 4),
    Notice("cc by nc", "cc-by-nc"),
    Notice("cc by nd", "cc-by-nd"),
    Notice("cc by sa", "cc-by-sa"),
    Notice("creative commons attribution", "cc-by", 2),
    Notice("creative commons zero", "cc0", 2),
)

#: Words of a text where it stands: the same characters that ``plain_words`` keeps.
_WORD = regex.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")
_SPAN = "struct<label:string,notice:string,edits:int,word:long,start:long,end:long>"


class NoticeSearch:
    def __init__(self, notices: Sequence[Notice]):
        self.notices = notices
        # The best match of a notice, at the edges of words.
        self.match = [regex.compile(rf"(?b)(?<= )(?:{regex.escape(n.text, literal_spaces=True)}){{e<={n.edits}}}(?= )") for n in notices]
        pieces: dict[str, list[tuple[int, int]]] = defaultdict(list)
        for i, n in enumerate(notices):
            cuts = [len(n.text) * k // (n.edits + 1) for k in range(n.edits + 2)]
            for a, b in zip(cuts, cuts[1:]):
                pieces[n.text[a:b]].append((i, b))
        self.pieces = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.pieces.add_word(piece, places)
        if pieces:
            self.pieces.make_automaton()

    def _found(self, text: str) -> Iterator[tuple[int, int, int, int]]:
        """(notice, edits, start, end) of every notice around a piece, repeats included."""
        for last, places in self.pieces.iter(text) if len(self.pieces) else ():
            for i, behind in places:
                notice = self.notices[i]
                start = last + 1 - behind
                # With the spaces on both sides.
                around = max(start - notice.edits - 1, 0)
                match = self.match[i].search(text[around : start + len(notice.text) + notice.edits + 1])
                if match:
                    yield i, sum(match.fuzzy_counts), around + match.start(), around + match.end()

    def search(self, text: bytes | None) -> tuple[int, list[dict]]:
        """Number of words, and the notices by place. Of overlapping finds of one notice, the
        one with the fewest edits counts, then the first."""
        words = plain_words(text)
        plain = f" {b' '.join(words).decode()} "
        kept: list[tuple[int, int, int, int]] = []
        last_end: dict[int, int] = {}
        runs: dict[int, list[tuple[int, int, int, int]]] = defaultdict(list)
        for found in sorted(set(self._found(plain)), key=lambda f: f[2]):
            i, _, start, end = found
            if start >= last_end.get(i, 0):
                kept += _apart(runs.pop(i, []))
            runs[i].append(found)
            last_end[i] = max(end, last_end.get(i, 0))
        kept += [f for run in runs.values() for f in _apart(run)]
        if not kept:
            return len(words), []
        kept.sort(key=lambda f: (f[2], f[0]))
        places = [m.span() for m in _WORD.finditer(text.decode())]
        spans, word, at = [], 0, 1
        for i, edits, start, end in kept:
            word, at = word + plain.count(" ", at, start), start
            last = word + plain.count(" ", start, end)
            notice = self.notices[i]
            spans.append({"label": notice.label, "notice": notice.text, "edits": edits, "word": word, "start": places[word][0], "end": places[last][1]})
        return len(words), spans


def _apart(run: list[tuple[int, int, int, int]]) -> list[tuple[int, int, int, int]]:
    """Of finds that overlap in a chain, the best ones that don't overlap each other."""
    kept: list[tuple[int, int, int, int]] = []
    for found in sorted(run, key=lambda f: (f[1], f[2], f[3])):
        if all(found[3] <= k[2] or found[2] >= k[3] for k in kept):
            kept.append(found)
    return kept


def find_notices(docs: DataFrame, text_col: str = "text", notices: Sequence[Notice] = NOTICES) -> DataFrame:
    """``docs`` with the columns ``n_words`` and ``notices``: structs (label, notice, edits,
    word, start, end) by place. word counts words from 0; start and end are code points of
    the text as it is, the end exclusive.

    A notice may stand inside another one: all notices are reported. Null and empty texts
    have no words and no notices. Repeated rows are searched each. Other columns stay;
    existing columns named ``n_words`` or ``notices`` are replaced.
    """

    @F.arrow_udf(f"n_words long, notices array<{_SPAN}>")
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        search = NoticeSearch(notices)
        span = pa.struct([("label", pa.string()), ("notice", pa.string()), ("edits", pa.int32()), ("word", pa.int64()), ("start", pa.int64()), ("end", pa.int64())])
        for texts in batches:
            # Only one text at a time is copied out of the batch.
            found = [search.search(text.as_py()) for text in texts]
            yield pa.StructArray.from_arrays([pa.array([f[0] for f in found], pa.int64()), pa.array([f[1] for f in found], pa.list_(span))], ["n_words", "notices"])

    others = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in ("n_words", "notices")]
    # Packed, the columns can't clash with the name of the result.
    scanned = docs.select(F.struct(*others).alias("row"), scan(F.col(text_col).cast("binary")).alias("found"))
    return scanned.select("row.*", "found.n_words", "found.notices")
