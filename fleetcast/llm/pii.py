"""Personal data in text: e-mail addresses, IP addresses, card and phone numbers.

Plain identifiers are found in the text itself.  Disguised ones are found in a
normalised view of it: small transducers fold look-alike characters, turn spelled
digits into digits and undo "at" and "dot" disguises, while every character of the
view remembers which source characters it stands for.  Spans found in the view are
mapped back, so all spans refer to the original text.

"john at example.com" is an address and "works at example.com" is not.  The documents
themselves tell the two apart: "works" stands before "at" more often without a host after it.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetcast.llm.batches import map_texts

KINDS = ("email", "ip", "card", "phone")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile("[0-9]")

Span = tuple[int, int, int]


def _luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost matches, found from each ``@`` outwards so that long runs of letters cost nothing."""
    floor, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > floor and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            floor = domain.end()
            yield start, floor
        at = text.find("@", max(at + 1, floor))


def plain_spans(text: str) -> list[Span]:
    """Spans ``(kind, start, end)`` of undisguised identifiers, by start and then kind."""
    spans = [(0, s, e) for s, e in _emails(text)]
    if _DIGIT.search(text):
        for m in _IP.finditer(text):
            if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m[0].split(".")):
                spans.append((1, *m.span()))
        for m in _CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and _luhn(digits):
                spans.append((2, *m.span()))
        for m in _PHONE.finditer(text):
            if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
                spans.append((3, *m.span()))
    return sorted(spans, key=lambda x: (x[1], x[0]))


#: Cyrillic and Greek letters that look like Latin ones, and the letters they imitate.
_LOOKALIKES = dict(zip("АВЕКМНОРСТХаеорсухіјѕΑΒΕΖΗΙΚΜΝΟΡΤΥΧο", "ABEKMHOPCTXaeopcyxijsABEZHIKMNOPTYXo", strict=True))
_FOLD = {ord(a): b for a, b in _LOOKALIKES.items()}
_FOLD |= {c: chr(c - 0xFEE0) for c in range(0xFF01, 0xFF5F)}  # full-width forms
_FOLD |= {first + i: str(i % 10) for first, n in ((0x660, 10), (0x6F0, 10), (0x1D7CE, 50)) for i in range(n)}
_FOLDED = re.compile("[" + "".join(map(chr, _FOLD)) + "]")
_INVISIBLE = re.compile("[\u00ad\u200b-\u200d\u2060\ufeff]+")

_DIGIT_WORDS = ("zero", "one", "two", "three", "four", "five", "six", "seven", "eight", "nine")
_NUMBER = "(?:" + "|".join(_DIGIT_WORDS) + ")"
_SPELLED = re.compile(rf"\b{_NUMBER}(?:[ ,-]{{1,2}}{_NUMBER}){{2,}}\b", re.IGNORECASE)
_NUMBER_WORD = re.compile(_NUMBER, re.IGNORECASE)
_DOT = r"(?: ?[\[({<] ?(?:dot|\.) ?[\])}>] ?| dot )"
_AT = r"(?: ?[\[({<] ?(?:at|@) ?[\])}>] ?| at )"
#: A name, and the disguised host after it if there is one.  Names without a host match too, and
#: nothing is given back once matched, so that no character is the start of a second attempt.
_ADDRESS = re.compile(
    rf"[A-Za-z0-9_%+-]++(?:(?:\.|{_DOT})[A-Za-z0-9_%+-]++)*+(?P<host>(?:@|{_AT})[A-Za-z0-9-]++(?:(?:\.|{_DOT})[A-Za-z0-9-]++)++)?",
    re.IGNORECASE,
)
_DOT_OR_AT = re.compile(f"(?P<dot>{_DOT})|{_AT}", re.IGNORECASE)
#: Four groups of digits with plain or disguised dots between them.
_DOTTED = re.compile(rf"(?<![0-9])[0-9]++(?:(?:\.|{_DOT})[0-9]++){{3}}", re.IGNORECASE)
#: Endings that make "name at host dot ending" an address rather than prose.
_ENDINGS = ("com", "org", "net", "edu", "gov", "info", "biz", "io", "co", "uk", "de", "fr", "es", "it", "eu", "us")
#: Every disguise that the view undoes; a bare "at" is one only before a host.
_HINT = re.compile(r"[\[({<] ?(?:dot|at|[.@]) ?[\])}>]| dot | at [a-z0-9-]++\.[a-z0-9-]", re.IGNORECASE)

#: A word, " at " and the start of a host if one follows, as a JVM pattern for lower-case text.
_BEFORE_AT = r"(?<![a-z0-9._%+-])[a-z0-9._%+-]++ at (?:[a-z0-9-]++\.[a-z0-9-])?"
#: Words are told apart by a checksum modulo this number, which bounds what tasks are sent.
WORD_SLOTS = 1 << 20


class View:
    """A rewritten text whose characters know their source characters."""

    def __init__(self, text: str):
        self.text = text
        self.starts = np.arange(len(text))
        self.ends = self.starts + 1

    def rewrite(self, edits: list[tuple[int, int, str]]) -> None:
        """Replace stretches ``(start, end, new)``, in order; new characters stand for the whole stretch."""
        if not edits:
            return
        text, starts, ends, at = [], [], [], 0
        for s, e, new in edits:
            text += [self.text[at:s], new]
            starts += [self.starts[at:s], np.full(len(new), self.starts[s])]
            ends += [self.ends[at:s], np.full(len(new), self.ends[e - 1])]
            at = e
        self.text = "".join([*text, self.text[at:]])
        self.starts = np.concatenate([*starts, self.starts[at:]])
        self.ends = np.concatenate([*ends, self.ends[at:]])


def _digits(m: re.Match) -> list[tuple[int, int, str]]:
    """Edits that turn a run of number words into digits: each word to one, the separators to nothing."""
    words = list(_NUMBER_WORD.finditer(m[0]))
    stops = [w.start() for w in words[1:]] + [len(m[0])]
    out = []
    for w, stop in zip(words, stops, strict=True):
        out.append((m.start() + w.start(), m.start() + w.end(), str(_DIGIT_WORDS.index(w[0].lower()))))
        if stop > w.end():
            out.append((m.start() + w.end(), m.start() + stop, ""))
    return out


def _slot(word: str) -> int:
    return zlib.crc32(word.lower().encode()) % WORD_SLOTS


def prose_words(docs: DataFrame) -> frozenset[int]:
    """Slots of the words that stand before "at" more often in prose than before a host, over all texts."""
    found = docs.select(F.explode(F.regexp_extract_all(F.lower("text"), F.lit(_BEFORE_AT), F.lit(0))).alias("found"))
    slot = F.crc32(F.substring_index("found", " at ", 1).cast("binary")) % WORD_SLOTS
    uses = found.groupBy(slot.alias("slot")).agg(F.count_if(F.col("found").endswith(" at ")).alias("prose"), F.count(F.lit(1)).alias("all"))
    return frozenset(r["slot"] for r in uses.where("prose < all and 2 * prose > all").select("slot").collect())  # at most WORD_SLOTS


def _address(a: re.Match, prose: frozenset[int]) -> list[tuple[int, int, str]]:
    """Edits that write a disguised address plainly; none for prose that only reads like one."""
    disguises = list(_DOT_OR_AT.finditer(a[0]))
    if " at " in a[0].lower():
        name, host = a[0][: disguises[0].start()], a[0][disguises[0].end() :].lower()
        only_at = len(disguises) == 1
        if not host.endswith(_ENDINGS) or only_at and (host.startswith("www.") or _slot(name) in prose):
            return []
    return [(a.start() + m.start(), a.start() + m.end(), "." if m["dot"] else "@") for m in disguises]


def disguised_spans(text: str, prose: frozenset[int] = frozenset()) -> list[Span]:
    """Spans of identifiers that only show in the normalised view of ``text``; ``prose`` as for :func:`find_spans`."""
    folded = not text.isascii() and bool(_FOLDED.search(text) or _INVISIBLE.search(text))
    if not (folded or _HINT.search(text) or _SPELLED.search(text)):
        return []
    view = View(text.translate(_FOLD) if folded else text)
    view.rewrite([(*m.span(), "") for m in _INVISIBLE.finditer(view.text)])
    view.rewrite([edit for m in _SPELLED.finditer(view.text) for edit in _digits(m)])
    view.rewrite([(a.start() + m.start(), a.start() + m.end(), ".") for a in _DOTTED.finditer(view.text) for m in _DOT_OR_AT.finditer(a[0])])
    view.rewrite([edit for a in _ADDRESS.finditer(view.text) if a["host"] for edit in _address(a, prose)])
    return [(k, int(view.starts[s]), int(view.ends[e - 1])) for k, s, e in plain_spans(view.text)]


def _touches(taken: list[tuple[int, int]], span: Span) -> bool:
    """Whether a span overlaps one of ``taken``, which are in order and apart from each other."""
    before = bisect_left(taken, (span[2],))
    return before > 0 and taken[before - 1][1] > span[1]


def find_spans(text: str | None, prose: frozenset[int] = frozenset()) -> tuple[list[Span], list[Span]]:
    """Plain spans, and all spans: the plain ones and disguised ones that touch none of their kind.

    A word of ``prose`` (see :func:`prose_words`) before a bare "at" is no one's address.
    """
    plain = plain_spans(text or "")
    more = disguised_spans(text or "", prose)
    if more:
        taken = [[(s, e) for kind, s, e in plain if kind == k] for k in range(len(KINDS))]
        more = [x for x in more if not _touches(taken[x[0]], x)]
    return plain, sorted([*plain, *more], key=lambda x: (x[1], x[0]))


def describe(spans: list[Span]) -> str:
    """Spans as ``kind:start:end``, comma-joined."""
    return ",".join(f"{KINDS[k]}:{s}:{e}" for k, s, e in spans)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Identifiers in the whole text of every row of ``docs`` (``doc_id``, ``text``).

    Returns, per row, ``doc_id``, the number of plain identifiers of each kind,
    the SHA-256 of the plain spans and ``spans``, all spans with the disguised
    ones.  Offsets count code points; ends are exclusive.  A missing text counts
    as empty; repeated rows give repeated results; other columns are not read.
    """
    prose = prose_words(docs)

    def scan(texts: list[str | None]) -> list[tuple]:
        rows = []
        for text in texts:
            plain, spans = find_spans(text, prose)
            counts = [sum(k == kind for k, _, _ in plain) for kind in range(len(KINDS))]
            rows.append((*counts, hashlib.sha256(describe(plain).encode()).hexdigest(), describe(spans)))
        return list(zip(*rows, strict=True)) or [()] * 6

    return map_texts(docs, scan, "n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string")
