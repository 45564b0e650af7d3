"""Personal data in text, also where it is disguised.

Plain detectors find e-mail addresses, IP addresses, card and phone numbers.
Then a chain of rewriting steps undoes disguises: look-alike and full-width
characters, invisible characters, spelled digits, and "at" and "dot" written
out. Every step keeps, for each character it writes, the part of the original
text it stands for. The same detectors run over the rewritten text, and what
they find is mapped back to the original characters.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Callable, Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")

DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
#: The last three parts are optional so that long runs of digits are read once.
IP = re.compile(r"[0-9]+((?:\.[0-9]+){3})?")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
NOT_DIGIT = re.compile(r"[^0-9]")

Span = tuple[str, int, int]


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        if start < at and (domain := DOMAIN.match(text, at + 1)):
            done = domain.end()
            yield start, done
        at = text.find("@", max(at + 1, done))


def passes_luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(d * 2 - 9 * (d > 4) for d in map(int, even))) % 10 == 0


def plain_spans(text: str) -> list[Span]:
    """Identifiers written plainly, by kind as in :data:`KINDS`, then by start."""
    found = [("email", a, b) for a, b in _emails(text)]
    for m in IP.finditer(text) if "." in text else ():
        if m[1] and all(len(n := p.lstrip("0")) <= 3 and int(n or 0) <= 255 for p in m[0].split(".")):
            found.append(("ip", *m.span()))
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 16 and 16 <= len(d := NOT_DIGIT.sub("", m[0])) <= 19 and passes_luhn(d):
            found.append(("card", *m.span()))
    for m in PHONE.finditer(text) if "+" in text else ():
        if 8 <= len(NOT_DIGIT.sub("", m[0])) <= 15:
            found.append(("phone", *m.span()))
    return found


#: Cyrillic and Greek letters that look like the Latin ones below them.
ALIKE = "АВЕКМНОРСТХУаеорсухіјѕԁԛԝΑΒΕΖΗΙΚΜΝΟΡΤΥΧοα"
LATIN = "ABEKMHOPCTXYaeopcyxijsdqwABEZHIKMNOPTYXoa"
#: Full-width forms of ASCII, and the digits of some other scripts.
LOOKS = str.maketrans(ALIKE, LATIN) | {0xFEE0 + c: c for c in range(0x21, 0x7F)}
LOOKS |= {zero + d: 0x30 + d for zero in (0x0660, 0x06F0, 0x0966, 0x1D7CE, 0x1D7D8, 0x1D7E2, 0x1D7EC, 0x1D7F6) for d in range(10)}
LOOK = re.compile("[" + "".join(map(chr, LOOKS)) + "]")
INVISIBLE = re.compile("[\u00ad\u200b-\u200f\u2060\ufeff]+")

DIGITS = {w: str(i) for i, w in enumerate("zero one two three four five six seven eight nine".split())}
_D = "|".join(DIGITS)
#: At least four of these words in a row. A numeral begins a run only before a dot, so that it isn't joined to digits that follow it.
SPELLED = re.compile(rf"\b(?:plus|{_D}|[0-9]+(?=[\s,-]+(?:dot|point)\b))(?:[\s,-]+(?:dot|point|[0-9]+|{_D})){{3,}}\b", re.I)
SPELLED_WORD = re.compile(rf"plus|dot|point|[0-9]+|{_D}", re.I)
#: White space is read from its start only, and never given back, so that long runs of it are read once.
AT = re.compile(
    r"(?<!\s)\s*+[\[({<]\s*+at\s*+[\])}>]\s*+|(?<=\w)\s++at\s++(?=[\w-]{1,63}(?:\s++dot\s|\s*+[\[({<]\s*+dot\b))", re.I
)
DOT = re.compile(r"(?<!\s)\s*+[\[({<]\s*+dot\s*+[\])}>]\s*+|(?<=\w)\s++dot\s++(?=\w)", re.I)
BRACKETED = re.compile(r"[\[({<]\s*+(?:at|dot)\s*+[\])}>]", re.I)
#: Words that stand before a plain "at" in ordinary prose, as in "read about us at example dot com"; none of them is taken for the name in an address.
BEFORE_AT = frozenset(
    "about and are available back based be been call contact dinner find found go he her here him hosted i is it live located look "
    "me meet meeting more now online or out page see she shop site store that them there these they this those today up us visit was "
    "we website were work works write you".split()
)
LAST_WORD = re.compile(r"[\w.%+-]{1,64}\Z")


def _digits(run: re.Match) -> str:
    words = (w.lower() for w in SPELLED_WORD.findall(run[0]))
    return "".join({"plus": "+", "dot": ".", "point": "."}.get(w) or DIGITS.get(w, w) for w in words)


def _at(found: re.Match) -> str | None:
    """The sign for an "at" in brackets, or behind what can be a name; else it stays."""
    before = None if BRACKETED.search(found[0]) else LAST_WORD.search(found.string, max(0, found.start() - 64), found.start())
    return None if before and before[0].lower() in BEFORE_AT else "@"


#: What the steps after the look-alikes replace, and by what; None leaves the text as it is.
STEPS: tuple[tuple[re.Pattern, Callable[[re.Match], str | None]], ...] = (
    (INVISIBLE, lambda _: ""),
    (SPELLED, _digits),
    (AT, _at),
    (DOT, lambda _: "."),
)


def rewrite(text: str, source: np.ndarray, pattern: re.Pattern, new: Callable[[re.Match], str | None]) -> tuple[str, np.ndarray]:
    """Replace what ``pattern`` finds; ``source`` has a row (start, end) in the original for each character of the text."""
    parts, rows, done = [], [], 0
    for m in pattern.finditer(text):
        if (put := new(m)) is None:
            continue
        parts += [text[done : m.start()], put]
        whole = [[source[m.start(), 0], source[m.end() - 1, 1]]]
        rows += [source[done : m.start()], np.repeat(np.array(whole, dtype=source.dtype), len(put), axis=0)]
        done = m.end()
    return "".join([*parts, text[done:]]), np.concatenate([*rows, source[done:]])


def disguised_spans(text: str) -> list[Span]:
    """Identifiers that only the rewritten text shows, as spans of the original."""
    plain = text.translate(LOOKS) if not text.isascii() and LOOK.search(text) else text
    if plain is text and not (
        "dot" in text.lower() and DOT.search(text) or BRACKETED.search(text) or SPELLED.search(text) or not text.isascii() and INVISIBLE.search(text)
    ):
        return []
    at = np.arange(len(text))
    source = np.stack([at, at + 1], axis=1)
    for pattern, new in STEPS:
        if pattern.search(plain):
            plain, source = rewrite(plain, source, pattern, new)
    return [(kind, int(source[a, 0]), int(source[b - 1, 1])) for kind, a, b in plain_spans(plain)]


def personal_spans(text: str | None) -> list[tuple[str, int, int, bool]]:
    """All spans as (kind, start, end, disguised), by kind, then start; plain ones win over disguised ones of their kind."""
    text = text or ""
    plain = plain_spans(text)
    starts, ends = ({kind: [s[i] for s in plain if s[0] == kind] for kind in KINDS} for i in (1, 2))

    def is_new(kind: str, start: int, end: int) -> bool:
        after = bisect_right(ends[kind], start)  # the first plain span that ends behind the start
        return after == len(ends[kind]) or starts[kind][after] >= end

    more = [s for s in disguised_spans(text) if is_new(*s)]
    found = [(*s, False) for s in plain] + [(*s, True) for s in more]
    return sorted(found, key=lambda s: (KINDS.index(s[0]), s[1]))


def redacted(text: str | None) -> str | None:
    """The text with each identifier replaced by its kind, such as ``[EMAIL]``; overlapping ones become one."""
    if not text or not (spans := personal_spans(text)):
        return text
    parts, done = [], 0
    for kind, start, end, _ in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= done:
            parts += [text[done:start], f"[{kind.upper()}]"]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def with_personal_data(docs: DataFrame, column: str = "personal_data") -> DataFrame:
    """Add an array of (kind, start, end, disguised) for ``text``: code points, end exclusive. Null texts get an empty array."""
    find = F.udf(personal_spans, "array<struct<kind:string,start:int,end:int,disguised:boolean>>", useArrow=True)
    return docs.withColumn(column, find("text"))


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced by its kind, and ``n_chars``, if there is one, counted anew."""
    out = docs.withColumn("text", F.udf(redacted, "string", useArrow=True)("text"))
    return out.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else out
