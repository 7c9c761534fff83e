"""Align the tokens of two tokenizers and count how many documents link each pair of ids.

Tokens of both sides that share bytes are linked. Pairs are counted out of
core: tasks sort the pairs of many documents into compressed runs, dealt out by
the first side's id; the runs of one radix are merged by a heap, which gives
every pair's total and, as an id's pairs follow each other, its greatest one.
The totals then return to the documents: those of the most common pairs as a
table of bounded size, all others through a join on the pair.
"""

from __future__ import annotations

import functools
import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketframe.llm.bpe import encoder, word_table
from marketframe.llm.words import short_batches, slices, text_of
from marketframe.session import new_output_dir

RUN_PAIRS = 4_000_000
TABLE_PAIRS = 1_000_000
ID_BITS = 24
ID_MASK = (1 << ID_BITS) - 1
COUNTS = ("n_a", "n_b", "n_groups", "n_links")


class PieceEncoder:
    """A SentencePiece model and the bytes that its ids stand for."""

    def __init__(self, path: str):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(self.model.get_piece_size())
        self.pieces = [bytes([int(self.model.id_to_piece(i)[3:5], 16)]) if self.model.is_byte(i)
                       else self.model.id_to_piece(i).replace("▁", " ").encode() for i in ids]
        self.sizes = np.array([len(p) for p in self.pieces])


@functools.cache
def piece_encoder(path: str) -> PieceEncoder:
    return PieceEncoder(path)


@functools.cache
def _written(size: int) -> list[str]:
    """Every id in decimal, followed by each of the three separators."""
    return [f"{i}{end}" for i in range(size) for end in ",|;"]


def _squeezed(pairs: np.ndarray, times: np.ndarray) -> bytes:
    """Ascending pairs and a number for each, in few bytes."""
    steps = np.diff(pairs, prepend=np.int64(0)).astype("<i8").view(np.uint8).reshape(-1, 8)
    return zstandard.compress(steps.T.tobytes() + times.astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes(), 1)


def _unsqueezed(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(12, -1)
    steps, times = np.ascontiguousarray(planes[:8].T), np.ascontiguousarray(planes[8:].T)
    return np.cumsum(steps.view("<i8").ravel()), times.view("<i4").ravel()


@dataclass
class Aligned:
    """Alignment of some texts: counts, written groups and linked pairs of each."""

    counts: np.ndarray
    groups: list[str]
    links: list[bytes]


def align(texts: list[str], first: "WordEncoder", table: "WordTable", second: PieceEncoder) -> Aligned:
    """Align texts that both sides encode without loss; others count as empty."""
    spaced = pa.array([" " + t if t else "" for t in texts], pa.string())
    buffer = text_of(spaced)
    a, first_a = first.encode(spaced, table)
    found = second.model.encode([t or "" for t in texts], num_threads=1)
    first_b = np.concatenate([[0], np.cumsum([len(x) for x in found])])
    b = np.fromiter((i for ids in found for i in ids), np.int64, int(first_b[-1]))
    raw, pieces = buffer.data.tobytes(), second.pieces.__getitem__
    before_b = np.concatenate([[0], np.cumsum(second.sizes[b])])[first_b]
    if not np.array_equal(before_b, buffer.offsets) or b"".join(map(pieces, b.tolist())) != raw:
        spans = zip(found, buffer.offsets[:-1].tolist(), buffer.offsets[1:].tolist(), strict=True)
        whole = [b"".join(map(pieces, ids)) == raw[p:q] for ids, p, q in spans]
        return align([t if ok else "" for t, ok in zip(texts, whole, strict=True)], first, table, second)

    sizes_a = np.array([len(p) for p in first.pieces])
    ends_a, ends_b = np.zeros(len(raw) + 1, bool), np.zeros(len(raw) + 1, bool)
    ends_a[np.cumsum(sizes_a[a])] = True
    ends_b[np.cumsum(second.sizes[b])] = True
    # Between two neighbouring ends lies one link: a stretch that one token of each side covers.
    ends = np.flatnonzero(ends_a | ends_b)
    in_a, in_b = ends_a[ends], ends_b[ends]
    both = in_a & in_b
    of_a, of_b, group = (np.cumsum(x) - x for x in (in_a, in_b, both))
    link = np.searchsorted(ends, buffer.offsets, "right")
    groups = np.concatenate([[0], np.cumsum(both)])[link]

    group_a, group_b = group[in_a], group[in_b]
    many_a, many_b = np.bincount(group_a), np.bincount(group_b)
    order = np.empty(len(a) + len(b), np.int64)
    order[np.arange(len(a)) + (np.cumsum(many_b) - many_b)[group_a]] = a * 3 + both[in_a]
    order[np.arange(len(b)) + np.cumsum(many_a)[group_b]] = b * 3 + 2 * both[in_b]
    written = _written(max(len(first.pieces), len(second.pieces))).__getitem__
    bounds = (first_a + first_b).tolist()
    lines = ["".join(map(written, order[p:q].tolist()))[:-1] for p, q in zip(bounds, bounds[1:], strict=False)]

    row = np.repeat(np.arange(len(texts)), np.diff(link))
    keys = (row << 2 * ID_BITS) | (a[of_a].astype(np.int64) << ID_BITS) | b[of_b]
    keys, times = np.unique(keys, return_counts=True)
    cuts = np.searchsorted(keys, np.arange(len(texts) + 1) << 2 * ID_BITS).tolist()
    keys &= (1 << 2 * ID_BITS) - 1
    links = [_squeezed(keys[p:q], times[p:q]) for p, q in zip(cuts, cuts[1:], strict=False)]
    return Aligned(np.array([np.diff(first_a), np.diff(first_b), np.diff(groups), np.diff(link)]), lines, links)


def align_tokens(docs: DataFrame, byte_file: str, piece_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Align every text's byte-level BPE tokens with its SentencePiece tokens.

    Both sides encode the text with a space in front; special tokens written
    out in it are plain text. Returns ``id_col``, the numbers of tokens
    ``n_a`` and ``n_b``, of groups and of links, ``groups`` (where both sides
    end a token, a group ends: ``a1,a2|b1;a3|b2,b3``) and ``links``, the pairs
    for ``count_links``. Texts that are null, empty or changed by one of the
    tokenizers have no tokens. Repeated rows are aligned each by itself.
    """
    table = word_table(docs, byte_file, id_col, text_col, special_tokens=False)
    docs = docs.select(F.col(id_col).alias(id_col), F.col(text_col).alias("_text"))
    short_batches(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "_text"):
            found = align(batch.column("_text").to_pylist(), encoder(byte_file, False), table, piece_encoder(piece_file))
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, found.counts.astype(np.int64)), pa.array(found.groups, pa.string()),
                                              pa.array(found.links, pa.binary())], [id_col, *COUNTS, "groups", "links"])

    more = StructType.fromDDL(", ".join(f"{c} long" for c in COUNTS) + ", groups string, links binary")
    return docs.mapInArrow(run, StructType([docs.schema[id_col], *more]))


def _runs(batches: Iterator[pa.RecordBatch], radixes: int) -> Iterator[pa.RecordBatch]:
    """Sorted runs of pairs with the number of documents that hold each, one row per radix."""
    def run(held: list[np.ndarray]) -> pa.RecordBatch:
        pairs, many = np.unique(np.concatenate(held), return_counts=True)
        radix = (pairs >> ID_BITS) % radixes
        order = np.argsort(radix, kind="stable")
        present, first = np.unique(radix[order], return_index=True)
        parts = [_squeezed(pairs[at], many[at]) for at in np.split(order, first[1:])]
        return pa.RecordBatch.from_arrays([pa.array(present.astype(np.int32)), pa.array(parts, pa.binary())], ["radix", "run"])

    held, size = [], 0
    for batch in batches:
        for links in batch.column("links").to_pylist():
            held.append(_unsqueezed(links)[0])
            size += len(held[-1])
            if size >= RUN_PAIRS:
                yield run(held)
                held, size = [], 0
    if size:
        yield run(held)


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Totals of all pairs, and whether no other pair of the same first id has more; runs come ordered by radix."""
    rows = (row for batch in batches for row in batch.to_pylist())
    pairs, totals, best = [], [], []

    def table() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(pairs, pa.int64()), pa.array(totals, pa.int64()), pa.array(best, pa.bool_())],
                                          ["pair", "documents", "best"])

    for _, runs in groupby(rows, itemgetter("radix")):
        streams = [zip(*(x.tolist() for x in _unsqueezed(r["run"])), strict=True) for r in runs]
        merged = ((pair, sum(n for _, n in same)) for pair, same in groupby(heapq.merge(*streams), itemgetter(0)))
        for _, linked in groupby(merged, lambda x: x[0] >> ID_BITS):
            linked = list(linked)  # no more than the other side's vocabulary
            most = max(n for _, n in linked)
            pairs += [pair for pair, _ in linked]
            totals += [n for _, n in linked]
            best += [n == most for _, n in linked]
            if len(pairs) > 100_000:
                yield table()
                pairs, totals, best = [], [], []
    yield table()


def _common(totals: DataFrame, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs in order, with totals and best marks, of all totals that ``most`` pairs or fewer reach."""
    held, least = 0, None
    for documents, n in sorted(map(tuple, totals.groupBy(F.least("documents", F.lit(most)).alias("n")).count().collect()), reverse=True):
        held += n
        if held > most:
            break
        least = documents
    rows = totals.where(F.col("documents") >= least if least else F.lit(False)).toArrow().sort_by("pair")
    return tuple(rows[name].to_numpy() for name in ("pair", "documents", "best"))


def count_links(aligned: DataFrame, table_pairs: int = TABLE_PAIRS) -> DataFrame:
    """Replace ``links`` by what the whole corpus says about each document's links.

    A pair's count is the number of rows that link it. ``n_best`` is the number
    of a row's links whose count no other pair of the same first id exceeds,
    ``count_sum`` the sum of its links' counts. The rows are stored in the work
    folder first. The ``table_pairs`` most common pairs are looked up where the
    documents are, so no pair that many share is ever shuffled.
    """
    spark = aligned.sparkSession

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at = TaskContext.get().partitionId() << 33
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.arange(at, at + batch.num_rows))], [*batch.schema.names, "_row"])
            at += batch.num_rows

    def stored(df: DataFrame, name: str) -> DataFrame:
        path = new_output_dir(spark, name)
        df.write.option("compression", "zstd").parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    rows = stored(aligned.mapInArrow(number, StructType([*aligned.schema]).add("_row", "long")), "aligned")
    radixes = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    runs = rows.select("links").mapInArrow(lambda batches: _runs(batches, radixes), "radix int, run binary")
    runs = runs.repartition("radix").sortWithinPartitions("radix")
    totals = stored(runs.mapInArrow(_merged, "pair long, documents long, best boolean"), "pairs")
    common, counts, best = _common(totals, table_pairs)

    def links_of(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        """Row, pair, times and place in the common table (or -1) of all links in a batch."""
        found = [_unsqueezed(x) for x in batch.column("links").to_pylist()]
        row = np.repeat(np.arange(len(found)), [len(p) for p, _ in found])
        pairs, times = (np.concatenate([x[k] for x in found]) for k in (0, 1))
        at = np.minimum(np.searchsorted(common, pairs), max(0, len(common) - 1))
        return row, pairs, times, np.where(common[at] == pairs, at, -1) if len(common) else np.full(len(pairs), -1)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "links"):
            row, _, times, at = links_of(batch)
            row, times, at = row[at >= 0], times[at >= 0], at[at >= 0]
            sums = [np.zeros(batch.num_rows, np.int64) for _ in range(2)]
            np.add.at(sums[0], row, times * best[at])
            np.add.at(sums[1], row, times * counts[at])
            yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, sums)], [*batch.schema.names, "n_best", "count_sum"])

    def others(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "links"):
            row, pairs, times, at = links_of(batch)
            row, pairs, times = row[at < 0], pairs[at < 0], times[at < 0]
            yield pa.RecordBatch.from_arrays([batch.column("_row").take(pa.array(row)), pa.array(pairs), pa.array(times)], ["_row", "pair", "times"])

    rest = rows.select("_row", "links").mapInArrow(others, "_row long, pair long, times int").join(totals, "pair")
    rest = rest.groupBy("_row").agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("_best"),
                                    F.sum(F.col("times") * F.col("documents")).alias("_sum"))
    scored = rows.mapInArrow(score, StructType([*rows.schema]).add("n_best", "long").add("count_sum", "long"))
    zero = F.lit(0)
    return scored.join(rest, "_row", "left").withColumns({
        "n_best": F.col("n_best") + F.coalesce("_best", zero), "count_sum": F.col("count_sum") + F.coalesce("_sum", zero)},
    ).drop("_row", "_best", "_sum", "links")
