"""Finding and masking personal data by expanding from anchors.

An Aho-Corasick automaton passes over the text once and reports at-signs,
digits, address schemes and words that announce an identifier. From each of
these anchors a small parser reads outwards to the ends of the address or number
and validates it. Text without anchors costs no more than that one pass, and
long runs of digits or letters are read once, not once from every start.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from sift.llm.texts import text_blocks, through_python

#: Kinds whose spans follow the plain patterns below, in the order of equal starts.
BASE_KINDS = ("email", "ip", "card", "phone")
#: Kinds found through announcing words and schemes.
CUED_KINDS = ("login", "secret", "account")
KINDS = BASE_KINDS + CUED_KINDS

Span = tuple[str, int, int]

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_NUMERIC = frozenset("0123456789 .()+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_ZONE = re.compile(r"[0-9 .()+-]*")
# A number never starts inside a run of digits, so only the run's start is tried.
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"(?<![0-9])[0-9]([ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_LOGIN = re.compile(r"[^\s/@:]+:[^\s/@]+@[A-Za-z0-9.-]+")
#: What may stand between an announcing word and its value.
_GAP = re.compile(r"""["']?(?:\s?(?:number|no\.?|key|id))?\s*[:=#]\s*["']?""", re.IGNORECASE)
_SECRET = re.compile(r"(?=[A-Za-z_-]*[0-9])[A-Za-z0-9_+/=-]{16,}")
_ACCOUNT = re.compile(r"(?=[A-Z0-9 -]*[0-9])[A-Z0-9](?:[ -]?[A-Z0-9]){7,33}\b")
_CUES = {
    "secret": ("token", "secret", "password", "api_key", "apikey", "access_key"),
    "account": ("iban", "account", "ssn", "passport"),
}


def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    found.add_word("@", ("email", 1))
    found.add_word("://", ("login", 3))
    for digit in "0123456789":
        found.add_word(digit, ("number", 1))
    for kind, words in _CUES.items():
        for word in words:
            for form in {word, word.upper(), word.capitalize()}:
                found.add_word(form, (kind, len(form)))
    found.make_automaton()
    return found


_ANCHORS = _automaton()


def _luhn(digits: str) -> bool:
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(int(d) for d in digits[-1::-2]) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def _numbers(text: str, start: int, stop: int) -> Iterator[Span]:
    for m in _IP.finditer(text, start, stop):
        if all(len(p := part.lstrip("0")) <= 3 and int(p or 0) <= 255 for part in m[0].split(".")):
            yield "ip", *m.span()
    for m in _CARD.finditer(text, start, stop):
        digits = m[0].replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and _luhn(digits):
            yield "card", *m.span()
    for m in _PHONE.finditer(text, start, stop):
        if 10 <= sum(c.isdigit() for c in m[0]) <= 15:
            yield "phone", *m.span()


def find_spans(text: str) -> list[Span]:
    """(kind, start, stop) in code points, by start and then kind."""
    found: list[Span] = []
    mail_end = zone_end = secret_end = 0
    for last, (kind, size) in _ANCHORS.iter(text):
        at, after = last + 1 - size, last + 1
        if kind == "email":
            start = at
            while start > mail_end and text[start - 1] in _LOCAL:
                start -= 1
            if start < at and (m := _DOMAIN.match(text, after)):
                found.append(("email", start, m.end()))
                mail_end = m.end()
            else:
                mail_end = after
        elif kind == "number":
            if at >= zone_end:
                start = at
                while start > zone_end and text[start - 1] in _NUMERIC:
                    start -= 1
                zone_end = _ZONE.match(text, at).end()
                found += _numbers(text, start, zone_end)
        elif kind == "login":
            if m := _LOGIN.match(text, after):
                found.append(("login", *m.span()))
        elif gap := _GAP.match(text, after):
            if kind == "account":
                if m := _ACCOUNT.match(text, gap.end()):
                    found.append(("account", *m.span()))
            # A secret that starts within another one ends with it.
            elif gap.end() >= secret_end and (m := _SECRET.match(text, gap.end())):
                found.append(("secret", *m.span()))
                secret_end = m.end()
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def mask(text: str, spans: list[Span]) -> str:
    """The text with each span, or run of overlapping spans, replaced by its
    first kind in square brackets."""
    out, end = [], 0
    for kind, start, stop in spans:
        if start >= end:
            out += [text[end:start], f"[{kind.upper()}]"]
        end = max(end, stop)
    return "".join([*out, text[end:]])


_SPANS = "array<struct<kind:string,start:int,stop:int>>"


def find_personal_data(documents: DataFrame, masked: bool = False) -> DataFrame:
    """The documents with spans, an array of (kind, start, stop) in code points;
    with ``masked``, text has them replaced too.

    A null text has no spans and stays null. An input column named spans is
    replaced; all others are kept.
    """
    kept = [c for c in documents.columns if c != "spans"]

    def run(batches):
        for batch in batches:
            for start, stop, *_ in text_blocks(batch["text"]):
                part = batch.slice(start, stop - start)
                texts = part["text"].to_pylist()
                found = [find_spans(t) if t else [] for t in texts]
                columns = {c: part[c] for c in kept}
                if masked:
                    columns["text"] = pa.array([mask(t, s) if s else t for t, s in zip(texts, found)], pa.string())
                rows = [[{"kind": k, "start": a, "stop": b} for k, a, b in s] for s in found]
                kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("stop", pa.int32())]))
                yield pa.RecordBatch.from_arrays([*columns.values(), pa.array(rows, kind)], [*kept, "spans"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.select(*kept).schema)
    return through_python(documents.select(*kept), run, f"{fields}, spans {_SPANS}")
