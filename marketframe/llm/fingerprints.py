"""Fingerprints of texts from their least probable byte windows.

Every 32-byte window has an entropy. How often each entropy level occurs in the
corpus says how probable a window is; the rarest windows of each stretch of
text become its features. Features go into Bloom filters of 2048 bits, a new
one after each 128 features, and the chain of filters is the fingerprint. Two
fingerprints are alike as far as their filters share more bits than chance.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.llm.words import Text, hashes, short_batches, slices, text_of

WINDOW = 32  # bytes of a feature
STRETCH = 64  # windows among which the rarest is looked for
POPULAR = 16  # stretches in which a window must be the rarest
FILTER_BITS, FILTER_FEATURES, BITS_EACH = 2048, 128, 5
LEVELS = 256

_counts = np.arange(WINDOW + 1, dtype=np.float64)
_information = np.round(_counts * np.log(np.maximum(_counts, 1)) * (1 << 16)).astype(np.int64)
_STEP = np.diff(_information, prepend=0)


def entropy_levels(data: np.ndarray) -> np.ndarray:
    """Level of each window by its start: 0 for all bytes different, 255 for one byte repeated.

    Moving on by a byte changes the sum of c * log(c) over the byte counts c only
    for the byte that leaves and the one that enters.
    """
    windows = len(data) - WINDOW + 1
    if windows <= 0:
        return np.zeros(0, np.uint8)
    ahead, behind = np.ones(len(data), np.uint8), np.ones(len(data), np.uint8)
    for lag in range(1, WINDOW):
        same = (data[lag:] == data[:-lag]).view(np.uint8)
        ahead[:-lag] += same
        behind[lag:] += same
    total = np.empty(windows, np.int64)
    total[0] = _information[np.bincount(data[:WINDOW])].sum()
    total[1:] = _STEP[behind[WINDOW:]] - _STEP[ahead[:windows - 1]]
    return (np.cumsum(total) * (LEVELS - 1) // _information[WINDOW]).astype(np.uint8)


def _inside(text: Text) -> np.ndarray:
    """Which windows lie within one text."""
    windows = max(0, len(text.data) - WINDOW + 1)
    cross = np.zeros(windows + 1, np.int32)
    ends = text.offsets[1:-1]
    np.add.at(cross, np.clip(ends - WINDOW + 1, 0, windows), 1)
    np.add.at(cross, np.clip(ends, 0, windows), -1)
    return np.cumsum(cross[:-1]) == 0


def window_rarity(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """Rank of each entropy level, the rarest in ``docs`` first; windows of one repeated byte come last."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(LEVELS, np.int64)
        for batch in slices(batches, "text"):
            text = text_of(batch.column("text"))
            seen += np.bincount(entropy_levels(text.data)[_inside(text)], minlength=LEVELS)
        yield pa.RecordBatch.from_pydict({"level": np.arange(LEVELS), "seen": seen})

    rows = (docs.select(F.col(text_col).alias("text")).mapInArrow(run, "level long, seen long")
            .groupBy("level").agg(F.sum("seen").alias("seen")).collect())
    seen = np.zeros(LEVELS, np.int64)
    for row in rows:
        seen[row["level"]] = row["seen"]
    seen[-1] = np.iinfo(np.int64).max
    rank = np.empty(LEVELS, np.int64)
    rank[np.argsort(seen, kind="stable")] = np.arange(LEVELS)
    return rank


def _features(text: Text, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each feature and the text it belongs to, in order."""
    running, count = text.running(), len(text.offsets) - 1
    sizes = np.diff(text.offsets)
    windows = max(0, len(text.data) - WINDOW + 1)
    key = (rank[entropy_levels(text.data)] << 40) + np.arange(windows)
    none = np.int64(1 << 62)
    key[~_inside(text)] = none
    of = np.repeat(np.arange(count), sizes)[:windows]
    first = np.minimum.reduceat(np.append(key, none), np.minimum(text.offsets[:-1], windows)) if count else key[:0]
    rarest, width = key, 1
    while width < STRETCH:  # the least key of ever longer stretches; those that cross a text's end stop there
        later = np.append(rarest[width:], np.full(min(width, windows), none))
        same = np.append(of[width:], np.full(min(width, windows), -1)) == of
        rarest, width = np.where(same, np.minimum(rarest, later), rarest), width * 2
    places = (rarest[rarest < none] & ((1 << 40) - 1)).astype(np.int64)
    chosen = np.bincount(places, minlength=windows) >= POPULAR
    chosen[(first[(sizes >= WINDOW)] & ((1 << 40) - 1)).astype(np.int64)] = True
    at = np.flatnonzero(chosen)
    short = np.flatnonzero((sizes > 0) & (sizes < WINDOW))
    found = np.concatenate([hashes(running, at, at + WINDOW), hashes(running, text.offsets[short], text.offsets[short + 1])])
    owner = np.concatenate([of[at], short])
    order = np.argsort(owner, kind="stable")
    return found[order], owner[order]


def fingerprints(column: pa.Array, rank: np.ndarray) -> list[str]:
    """Fingerprint of each text; that of an empty text is empty."""
    text = text_of(column)
    found, owner = _features(text, rank)
    many = np.bincount(owner, minlength=len(column))
    chains = -(-many // FILTER_FEATURES)
    begin = np.cumsum(chains) - chains
    place = begin[owner] + (np.arange(len(owner)) - np.repeat(np.cumsum(many) - many, many)) // FILTER_FEATURES
    bits = np.zeros((int(chains.sum()), FILTER_BITS), bool)
    for k in range(BITS_EACH):
        bits[place, (found >> np.uint64(11 * k)) & np.uint64(FILTER_BITS - 1)] = True
    packed = np.packbits(bits, axis=1)
    return [base64.b64encode(packed[a:a + n].tobytes()).decode() for a, n in zip(begin.tolist(), chains.tolist(), strict=True)]


def likeness(a: str, b: str) -> float:
    """Likeness of two fingerprints from 0 to 1, 1 for equal ones.

    Each filter of the shorter chain is held against its best match in the
    other; shared bits beyond those expected by chance count, relative to the
    most that could be shared.
    """
    if a == b:
        return 1.0
    if not a or not b:
        return 0.0
    few, many = sorted((np.frombuffer(base64.b64decode(x), np.uint8).reshape(-1, FILTER_BITS // 8) for x in (a, b)), key=len)
    ones = np.bitwise_count(many).sum(axis=1, dtype=np.int64)
    score = weight = 0.0
    for own in few:
        size = int(np.bitwise_count(own).sum())
        chance = size * ones / FILTER_BITS
        shared = np.bitwise_count(many & own).sum(axis=1, dtype=np.int64)
        score += size * float(np.clip((shared - chance) / np.maximum(np.minimum(size, ones) - chance, 1e-9), 0, 1).max())
        weight += size
    return score / weight


def add_fingerprints(docs: DataFrame, rank: np.ndarray, text_col: str = "text", out_col: str = "fingerprint",
                     compare: Mapping[str, tuple[str, str]] | None = None) -> DataFrame:
    """Add the fingerprint of each text to ``docs``.

    ``compare`` names further result columns and, for each, the two fingerprint
    columns whose likeness it holds, old or new ones. Null texts count as
    empty, and null fingerprints as those of empty texts. Columns that have the
    name of a new one are replaced; all others pass through.
    """
    short_batches(docs.sparkSession)
    compare = dict(compare or {})
    others = [c for c in docs.columns if c != out_col and c not in compare]
    schema = docs.select(others).schema.add(out_col, "string")
    for name in compare:
        schema = schema.add(name, "double")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text_col):
            own = fingerprints(batch.column(text_col), rank)
            held = {c: own if c == out_col else batch.column(c).to_pylist() for pair in compare.values() for c in pair}
            like = [pa.array([likeness(x or "", y or "") for x, y in zip(held[a], held[b], strict=True)], pa.float64())
                    for a, b in compare.values()]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in others), pa.array(own, pa.string()), *like], schema.names)

    used = list(dict.fromkeys([*others, text_col, *(c for pair in compare.values() for c in pair if c != out_col)]))
    return docs.select(used).mapInArrow(run, schema)
