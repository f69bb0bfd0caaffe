"""Personal data in texts, also where it is disguised, with positions in the original.

Plain e-mail addresses, IPv4 addresses, payment cards and phone numbers are found
in the text as it is. A text with signs of disguise also goes through a
transducer that rewrites look-alike characters, spelled digits and words or
brackets for "at" and "dot", and keeps for each character it writes the span it
came from. What is found only after rewriting is mapped back through these spans.
"""

from __future__ import annotations

import hashlib
import re
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame

from flightlens.llm.texts import add_from_text, id_and_text, map_rows

KINDS = ("email", "ip", "card", "phone")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: Words for each digit from 0 to 9 in English, German, French and Spanish; the longer of two that begin alike comes first.
_DIGIT_WORDS = ("zero|null|zéro|cero", "one|eins|uno|un", "two|zwei|deux|dos", "three|drei|trois|tres", "four|vier|quatre|cuatro", "five|fünf|cinq|cinco", "six|sechs|seis", "seven|sieben|sept|siete", "eight|acht|huit|ocho", "nine|neun|neuf|nueve")

#: Characters that look like the ASCII character below them.
_LOOK_ALIKES = "аеорсухіјѕԁһΑΒΕΖΗΙΚΜΝΟΡΤΥΧАВЕКМНОРСТХοі＠．＋－"
_LOOKS_LIKE = "aeopcyxijsdhABEZHIKMNOPTYXABEKMHOPCTXoi@.+-"
_FOLD = dict(zip(_LOOK_ALIKES, _LOOKS_LIKE, strict=True)) | {chr(0xFF01 + i): chr(0x21 + i) for i in range(94)} | {chr(0x660 + i): str(i) for i in range(10)} | dict.fromkeys("​‌‍⁠﻿­", "")

#: Rewriting rules in order of preference; the first that matches at a position is taken.
_WORD = "|".join(_DIGIT_WORDS)
_DOT = r"\s*[\[({<]\s*(?:dot|punkt|point|punto)\s*[\])}>]\s*|(?<=\w)\s+dot\s+(?=\w)"
_RULES = re.compile(
    rf"""(?P<at>\s*[\[({{<]\s*at\s*[\])}}>]\s*|(?<=\w)\s+at\s+(?=[\w.-]++(?:{_DOT}|．)\w))
    |(?P<dot>{_DOT})
    |(?P<digits>\b(?:{_WORD})(?:[\s,-]+(?:{_WORD}))+\b)
    |(?P<fold>[{re.escape("".join(_FOLD))}])""",
    re.IGNORECASE | re.VERBOSE,
)
_DIGIT = re.compile("|".join(f"({words})" for words in _DIGIT_WORDS), re.IGNORECASE)
#: Single digit words are common in plain prose, so they are rewritten only where one stands beside figures.
_SINGLE = re.compile(rf"(?<![^\W\d_])(?P<digits>{_WORD})(?![^\W\d_])", re.IGNORECASE)
_BESIDE_FIGURES = re.compile(rf"[0-9][ ().-]{{0,3}}(?:{_WORD})(?![^\W\d_])|(?<![^\W\d_])(?:{_WORD})[ ().-]{{0,3}}[0-9]", re.IGNORECASE)


class Span(NamedTuple):
    kind: str
    start: int
    end: int


def passes_luhn(digits: str) -> bool:
    total = 0
    for i, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + i % 2)
        total += value - 9 * (value > 9)
    return total % 10 == 0


def plain_spans(text: str) -> list[Span]:
    """Personal data written plainly; the matches of a kind don't overlap."""
    found, free = [], 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            free = domain.end()
            found.append(Span("email", start, free))
        at = text.find("@", max(at + 1, free))
    for match in _IP.finditer(text):
        if all(len(part.lstrip("0")) < 4 and int(part) < 256 for part in match[0].split(".")):
            found.append(Span("ip", *match.span()))
    for match in _CARD.finditer(text):
        digits = match[0].replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and passes_luhn(digits):
            found.append(Span("card", *match.span()))
    for match in _PHONE.finditer(text) if "+" in text else ():
        if 9 <= sum(c.isdigit() for c in match[0]) <= 15:
            found.append(Span("phone", *match.span()))
    return found


def rewrite(text: str, rules: re.Pattern[str] = _RULES) -> tuple[str, list[int], list[int]]:
    """The text without disguises, and for each character the start and end of its source."""
    out: list[str] = []
    starts: list[int] = []
    ends: list[int] = []

    def put(characters: str, start: int, end: int) -> None:
        for c in characters:
            out.append(c)
            starts.append(start)
            ends.append(end)

    done = 0
    for match in [*rules.finditer(text), None]:
        start = match.start() if match else len(text)
        out.extend(text[done:start])
        starts.extend(range(done, start))
        ends.extend(range(done + 1, start + 1))
        if match is None:
            break
        done = match.end()
        if match.lastgroup == "digits":
            for word in _DIGIT.finditer(text, start, done):
                put(str(word.lastindex - 1), *word.span())
        elif match.lastgroup == "fold":
            put(_FOLD.get(match[0], match[0]), start, done)
        else:
            put("@" if match.lastgroup == "at" else ".", start, done)
    return "".join(out), starts, ends


def disguised_spans(text: str, plain: list[Span]) -> list[Span]:
    """Personal data that only shows in full after rewriting, as spans of the original text.

    A plain span of the same kind may hold a part of one, but not all of it.
    """
    readings, maps, clear = [], [], text
    for sign, rules in ((_RULES, _RULES), (_BESIDE_FIGURES, _SINGLE)):
        if sign.search(clear):
            clear, starts, ends = rewrite(clear, rules)
            maps = [(starts, ends), *maps]
            readings = [(clear, maps), *readings]
    found, known = [], set(plain)
    # The last reading has the longest numbers. A word after a number can spoil it there, so the first counts too.
    for clear, maps in readings:
        for kind, start, end in plain_spans(clear):
            for starts, ends in maps:
                start, end = starts[start], ends[end - 1]
            span = Span(kind, start, end)
            if span not in known and not any(s.kind == kind and s.start <= start and end <= s.end for s in plain + found):
                found.append(span)
                known.add(span)
    return found


def spans_text(spans: list[Span]) -> str:
    """kind:start:end by start, then kind, joined by commas."""
    return ",".join(f"{s.kind}:{s.start}:{s.end}" for s in sorted(spans, key=lambda s: (s.start, KINDS.index(s.kind))))


def find_personal_data(documents: DataFrame) -> DataFrame:
    """Spans of personal data in every document.

    Returns doc_id, n_email, n_ip, n_card, n_phone (plainly written ones), base_sha256
    (of the plain spans as text), n_disguised (also those of which a plain span holds a part)
    and spans (``kind:start:end`` of all, in code points, end exclusive, joined by commas). A row for each input row; null and empty texts have none.
    """

    def find(batch: pd.DataFrame) -> pd.DataFrame:
        rows = []
        for doc, text in batch.itertuples(index=False):
            plain = plain_spans(text)
            hidden = disguised_spans(text, plain)
            counts = [sum(s.kind == kind for s in plain) for kind in KINDS]
            rows.append((doc, *counts, hashlib.sha256(spans_text(plain).encode()).hexdigest(), len(hidden), spans_text(plain + hidden)))
        return pd.DataFrame(rows, columns=["doc_id", *(f"n_{k}" for k in KINDS), "base_sha256", "n_disguised", "spans"])

    schema = "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, n_disguised long, spans string"
    return map_rows(id_and_text(documents), find, schema)


def mask(text: str) -> str:
    """The text with each span of personal data replaced by its kind in brackets; overlapping spans become one."""
    plain = plain_spans(text)
    out, done = [], 0
    for kind, start, end in sorted(plain + disguised_spans(text, plain), key=lambda s: (s.start, -s.end)):
        if start >= done:
            out += [text[done:start], f"[{kind.upper()}]"]
        done = max(done, end)
    return "".join([*out, text[done:]])


def mask_personal_data(documents: DataFrame) -> DataFrame:
    """Documents with personal data in their texts replaced by its kind in brackets; null text becomes empty."""
    return add_from_text(documents, lambda text: (mask(text),), "text string")
