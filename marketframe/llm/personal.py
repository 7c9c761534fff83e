"""Find personal data: e-mail and IP addresses, card and phone numbers.

Strict patterns with checks give the base spans, which always count. Looser
generators propose more: addresses written out in words, numbers with other
separators or lengths. Boosted trees judge those apart from the base spans by
their format, their context and whether their digits can be right. They learn
from base spans that are written in looser formats where they stand: a proposal
is a positive example if it covers one of these, and a negative one otherwise.
"""

from __future__ import annotations

import random
import re
import zlib
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.llm.boosting import BoostedTrees, fit
from marketframe.llm.small import bounded_sample
from marketframe.llm.words import short_batches, slices

KINDS = ("email", "ip", "card", "phone")
TRAIN_ROWS = 20_000
PRECISION = 0.98
FEATURES = 26

# A match can only begin where a run of its first characters begins, so each run is read once.
_LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?+[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
# Proposals: written-out addresses (which end with their sentence), and digits with any usual separators.
_SPELLED = re.compile(r"(?<![\w.%+-])[\w.%+-]{1,64}+ ?[(\[{]? ?(?:(?:at|AT)(?!\w)|@) ?[)\]}]? ?[\w-]{1,64}+(?: ?[(\[{]? ?(?:(?:dot|DOT)(?!\w)|\.(?! [A-Z])) ?[)\]}]? ?[\w-]{2,64}+)++")
_NUMBER = re.compile(r"(?<![0-9+])\+?[0-9](?:[ ().,/:-]{0,2}+[0-9])++")

Span = tuple[int, int, int]  # start, place of the kind in KINDS, end


def _luhn(digits: str) -> bool:
    twice = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(d - 9 * (d > 9) for d in twice)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(_DIGIT.findall(text))


def _in_range(address: str) -> bool:
    return all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in address.split("."))


def base_spans(text: str) -> list[Span]:
    """Spans of the strict patterns, leftmost and not overlapping within a kind; a match that fails its check is passed over."""
    out, done, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and _LOCAL.match(text, start - 1):
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            done = domain.end()
            out.append((start, 0, done))
        elif start < at:
            done = max(done, start)
        at = text.find("@", max(at + 1, done))
    if _DIGIT.search(text):
        out += [(m.start(), 1, m.end()) for m in _IP.finditer(text) if _in_range(m[0])]
        out += [(m.start(), 2, m.end()) for m in _CARD.finditer(text) if 12 <= len(d := _digits(m[0])) <= 19 and _luhn(d)]
        out += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return sorted(out)


def proposals(text: str) -> list[Span]:
    """Spans that may be personal data; they can overlap each other and the base spans."""
    out = []
    if "@" in text or " at" in text or "AT" in text or "(at" in text or "[at" in text or "{at" in text:
        out += [(m.start(), 0, m.end()) for m in _SPELLED.finditer(text)]
    if _DIGIT.search(text):
        for m in _NUMBER.finditer(text):
            count = len(_digits(m[0]))
            if m[0].count(".") == 3 and count <= 12:
                out.append((m.start(), 1, m.end()))
            if 12 <= count <= 19:
                out.append((m.start(), 2, m.end()))
            if 7 <= count <= 15:
                out.append((m.start(), 3, m.end()))
    return out


def _looser(kind: int, body: str, rng: random.Random) -> str:
    """The same personal data in a format that the strict patterns pass over."""
    if kind == 0:
        at, dot = rng.choice(((" at ", " dot "), (" at ", "."), (" AT ", " DOT "), (" (at) ", " (dot) "), ("(at)", "."), ("[at]", "[dot]"), (" @ ", ".")))
        name, domain = body.split("@", 1)
        return name + at + domain.replace(".", dot)
    if kind == 1:
        return body.replace(".", rng.choice((". ", " .")))
    if kind == 2:
        digits = _digits(body)
        return rng.choice((".", "/", "  ", " -", ", ")).join(digits[k:k + 4] for k in range(0, len(digits), 4))
    groups = re.findall(r"[0-9]+", body)
    if rng.random() < 0.5 and sum(map(len, groups[1:])) >= 7:  # without the country's code
        groups = [rng.choice(("", "0")) + groups[1], *groups[2:]]
    elif rng.random() < 0.5:
        return rng.choice(("", "00")) + body[1:].lstrip(" ().-")
    return rng.choice((" ", "-", ".", "/")).join(groups)


def loosened(text: str, base: list[Span]) -> tuple[str, list[Span]]:
    """The text with its base spans in looser formats, and where these stand in it."""
    rng, out, spans, size, done = random.Random(text), [], [], 0, 0
    for start, kind, end in base:
        if start < done:
            continue
        body = _looser(kind, text[start:end], rng)
        size += start - done
        spans.append((size, kind, size + len(body)))
        out += [text[done:start], body]
        size, done = size + len(body), end
    return "".join([*out, text[done:]]), spans


def examples(text: str) -> tuple[list[list[float]], list[bool]]:
    """Proposals of the kind that is judged later, apart from base spans, and whether they are personal data."""
    text, loose = loosened(text, base_spans(text))
    found = _apart(text, base_spans(text))
    covered = [Covered([s for s in loose if s[1] == kind]) for kind in range(len(KINDS))]
    return [describe(text, p) for p in found], [covered[p[1]].meets(p) for p in found]


def _plausible(kind: int, body: str) -> bool:
    """Whether the digits of a card number or an IP address can be right."""
    return _luhn(_digits(body)) if kind == 2 else kind != 1 or _in_range(".".join(re.findall(r"[0-9]+", body)))


def describe(text: str, span: Span) -> list[float]:
    """Format of a span and what stands around it, in ``FEATURES`` numbers."""
    start, kind, end = span
    body, before, after = text[start:min(end, start + 200)], text[max(0, start - 20):start], text[end:end + 20]
    groups = re.findall(r"[0-9]+", body)
    near = before[-1:] or " "
    return [
        kind, end - start, sum(map(len, groups)), len(groups), max(map(len, groups), default=0), min(map(len, groups), default=0),
        len(set("".join(groups))), body[0] == "+", body[0] == "0", body.count("@"), body.count("."), body.count("-"), body.count(" "),
        body.count("("), body.count(","), body.count("/"), body.count(":"), sum(c.isalpha() for c in body), near.isalnum(), near.isspace(),
        (after[:1] or " ").isalnum(), sum(c.isdigit() for c in before + after), before.rstrip()[-1:] in (":", "=", "\"", "#"),
        before.rstrip()[-1:] == ".", sum(c.isupper() for c in before), _plausible(kind, text[start:end])]


class Covered:
    """Parts of a text that spans cover, as ordered ranges without overlap."""

    def __init__(self, spans: list[Span]):
        self.starts: list[int] = []
        self.ends: list[int] = []
        for start, _, end in sorted(spans):
            if self.ends and start < self.ends[-1]:
                self.ends[-1] = max(self.ends[-1], end)
            else:
                self.starts.append(start)
                self.ends.append(end)

    def meets(self, span: Span) -> bool:
        at = bisect_right(self.ends, span[0])
        return at < len(self.ends) and self.starts[at] < span[2]

    def add(self, span: Span) -> None:
        """Cover a span that meets no other."""
        at = bisect_right(self.ends, span[0])
        self.starts.insert(at, span[0])
        self.ends.insert(at, span[2])


def _apart(text: str, base: list[Span]) -> list[Span]:
    covered = Covered(base)
    return [p for p in proposals(text) if not covered.meets(p)]


def train(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id", train_rows: int = TRAIN_ROWS,
          precision: float = PRECISION) -> BoostedTrees:
    """Fit the trees on the proposals in about ``train_rows`` documents.

    A kind needs some 250 base spans there to show the ``precision`` on those
    held out; with fewer, only its base spans are found.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            x, y, held = [], [], []
            for text in batch.column("text").to_pylist():
                described, personal = examples(text or "")
                x += described
                y += personal
                held += [zlib.crc32((text or "").encode()) % 5 == 0] * len(personal)  # copies of a text stay together
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.list_(pa.float64())), pa.array(y, pa.bool_()), pa.array(held, pa.bool_())], ["x", "y", "held"])

    rows = bounded_sample(docs, id_col, train_rows).select(F.col(text_col).alias("text")).mapInArrow(run, "x array<double>, y boolean, held boolean").toArrow()
    x = np.array(rows["x"].to_pylist(), np.float64).reshape(-1, FEATURES)
    return fit(x, np.array(rows["y"].to_pylist(), np.float64), np.array(rows["held"].to_pylist(), bool), precision)


def all_spans(text: str, base: list[Span], model: BoostedTrees) -> list[Span]:
    """Base spans and the selected proposals apart from them, the likeliest first where proposals overlap."""
    more = _apart(text, base)
    if not more:
        return base
    x = np.array([describe(text, p) for p in more], np.float64)
    likely = model.probability(x)
    chosen = model.select(x, likely)
    taken, covered = [], Covered([])
    for k in np.argsort(-likely, kind="stable"):
        if chosen[k] and not covered.meets(more[k]):
            covered.add(more[k])
            taken.append(more[k])
    return sorted(base + taken)


def redact(text: str, spans: list[Span]) -> str:
    """The text with each span replaced by its kind in brackets; overlapping spans become one."""
    out, done = [], 0
    for start, kind, end in spans:
        if start >= done:
            out += [text[done:start], f"[{KINDS[kind]}]"]
        done = max(done, end)
    return "".join([*out, text[done:]])


SPANS = "array<struct<kind:string,start:long,end:long>>"


def find_personal_data(docs: DataFrame, model: BoostedTrees, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """Spans of personal data and the redacted text of every document.

    Returns ``id_col``, ``base_spans``, ``spans`` (base ones and those the trees
    select; code points, end exclusive, by start and kind) and
    ``redacted_text``. A null text counts as empty and has no spans; each row is
    judged by itself, so repeated rows repeat in the result.
    """
    short_batches(docs.sparkSession)
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def named(spans: list[Span]) -> list[dict]:
        return [{"kind": KINDS[k], "start": a, "end": z} for a, k, z in spans]

    schema = docs.select(id_col).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            texts = [t or "" for t in batch.column("text").to_pylist()]
            base = [base_spans(t) for t in texts]
            found = [all_spans(t, b, model) for t, b in zip(texts, base, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(id_col), pa.array([named(b) for b in base], kind), pa.array([named(f) for f in found], kind),
                 pa.array([redact(t, f) for t, f in zip(texts, found, strict=True)], pa.string())],
                [id_col, "base_spans", "spans", "redacted_text"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
    return docs.select(id_col, F.col(text_col).alias("text")).mapInArrow(
        run, f"{fields}, base_spans {SPANS}, spans {SPANS}, redacted_text string")
