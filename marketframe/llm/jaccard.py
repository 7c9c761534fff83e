"""Near duplicates: texts whose sets of word shingles have a high Jaccard similarity.

Shingles have a total order, rare ones first. Two similar sets share a shingle
among the first few of both (the prefix), so rare shingles there are index keys
of their own. If the first shared one is frequent, all shared ones are, and the
prefix is extended until two sets must share several; then pairs of frequent
shingles are the keys, which far fewer texts have in common. Frequent means
that the shingle's hash class holds more than its share of the corpus. The
order decides only how many candidates there are, never which links are found.

Candidates are verified on their whole sets. To avoid the pairs within large
groups, each key first links its texts to one of them; only texts that are
still in different components are then held against each other.

Sketches are as many as texts, so they are joined by shuffles. Only short lists
of texts are broadcast, to keep whole texts where they are.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketframe.llm.components import components
from marketframe.llm.small import if_small
from marketframe.llm.words import Text, hashes, lower_ascii, mix, run_hashes, short_batches, slices, text_of, words_of
from marketframe.session import reuse

CLASS_BITS = 18
SKETCH = 16  # 64-bit words of the parity sketch
ROW_BITS = 56
NO_ID = (1 << 63) - 1
# What a text takes in a broadcast list, in values of 8 bytes, listed by its row number or by its id and digest.
BY_ROW, BY_DIGEST = 6, 18


def shingle_sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a text with fewer words is one shingle."""
    text = text_of(column)
    text = Text(lower_ascii(text.data), text.offsets)
    words = words_of(text)
    key = hashes(text.running(), words.start, words.end)
    runs = run_hashes(key, size)
    for first, end in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
        if end - first >= size:
            yield np.unique(runs[first:end - size + 1])
        else:
            yield run_hashes(key[first:end], end - first) if end > first else key[:0]


def frequent_classes(rows: DataFrame, size: int) -> np.ndarray:
    """Which hash classes of shingles hold clearly more texts than chance would put there."""
    classes, block = 1 << CLASS_BITS, 1 << 14

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(classes, np.int64)
        for batch in slices(batches, "text"):
            own = [*shingle_sets(batch.column("text"), size)]
            seen += np.bincount((np.concatenate(own) >> np.uint64(64 - CLASS_BITS)).astype(np.int64), minlength=classes)
        yield from blocks({k: seen[k * block:(k + 1) * block] for k in range(classes // block)})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for k, seen in zip(batch.column("block").to_pylist(), batch.column("seen").to_pylist(), strict=True):
                total[k] = total.get(k, 0) + np.frombuffer(seen, np.int64)
        yield from blocks(total)

    def blocks(of: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
        yield pa.RecordBatch.from_arrays([pa.array([*of], pa.int32()), pa.array([x.tobytes() for x in of.values()], pa.binary())],
                                         ["block", "seen"])

    schema = "block int, seen binary"
    found = rows.select("text").mapInArrow(count, schema).repartition(classes // block, "block").mapInArrow(add, schema).collect()
    seen = np.zeros(classes, np.int64)
    for row in found:
        seen[row["block"] * block:(row["block"] + 1) * block] = np.frombuffer(row["seen"], np.int64)
    usual = np.median(seen)
    return seen > usual + 6 * np.sqrt(usual) + 6


def _parts(count: int) -> int:
    return 1 << max(0, (count // 32).bit_length() - 1)


def index_keys(shingles: np.ndarray, frequent: np.ndarray, percent: int) -> np.ndarray:
    """Keys of a set such that two sets with the wanted similarity share one.

    Pairs of frequent shingles are only formed within parts of the hash range,
    one more shared shingle than parts being certain in the extended prefix. So
    their number stays in proportion to the set. Sets of about the same size
    agree on the number of parts, or have both numbers.
    """
    n = len(shingles)
    if not n:
        return shingles
    prefix = n - -(-percent * n // 100) + 1
    common = frequent[(shingles >> np.uint64(64 - CLASS_BITS)).astype(np.int64)]
    rare = shingles[~common]
    keys = [rare[:prefix]]
    if len(rare) < prefix:
        for parts in {_parts(percent * n // 100), _parts(-(-100 * n // percent))}:
            few = shingles[common][:prefix + parts - len(rare)]
            part = (few & np.uint64(parts - 1)).astype(np.int64)
            order = np.argsort(part, kind="stable")
            few, part = few[order], part[order]
            for ahead in range(1, int(np.bincount(part).max(initial=0))):
                same = part[ahead:] == part[:-ahead]
                keys.append(mix(few[:-ahead][same] * np.uint64(3) + mix(few[ahead:][same]) + np.uint64(parts)))
    return np.unique(np.concatenate(keys))


def _sketch(shingles: np.ndarray) -> np.ndarray:
    """Parity of the shingles per bit, in at least as many bits as shingles.

    Sketches differ in no more bits than their sets in shingles.
    """
    bits = max(SKETCH * 64, 1 << len(shingles).bit_length())
    odd = np.bincount((mix(shingles) & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8))


def _fold(sketch: np.ndarray, size: int) -> np.ndarray:
    """The sketch that the same set has in ``size`` bytes."""
    return np.bitwise_xor.reduce(sketch.reshape(-1, size), axis=0)


def _close(percent: int) -> Column:
    """Whether sizes and sketches of the texts ``x`` and ``y`` allow the wanted similarity."""
    differ = sum((F.bit_count(F.col(f"x.s{k}").bitwiseXOR(F.col(f"y.s{k}"))) for k in range(SKETCH)), F.lit(0))
    total = F.col("x.n") + F.col("y.n")
    return (differ * (100 + percent) <= total * (100 - percent)) & (
        F.abs(F.col("x.n") - F.col("y.n")) * (100 + percent) <= total * (100 - percent))


def _likely(pairs: DataFrame, marks: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b) that their whole sketches leave open.

    Only two texts that both have longer sketches than ``_close`` compares are looked at again.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for n, m, x, y in zip(*(batch.column(c).to_pylist() for c in ("n_a", "n_b", "of_a", "of_b")), strict=True):
                if x is None or y is None:
                    keep.append(True)
                    continue
                x, y = np.frombuffer(x, np.uint8), np.frombuffer(y, np.uint8)
                size = min(len(x), len(y))
                differ = int(np.bitwise_count(_fold(x, size) ^ _fold(y, size)).sum())
                keep.append(differ * (100 + percent) <= (n + m) * (100 - percent))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    longer = marks.where(F.octet_length("sketch") > SKETCH * 8)
    x, y = (longer.select(F.col("row").alias(c), F.col("n").alias(f"n_{c}"), F.col("sketch").alias(f"of_{c}")) for c in "ab")
    return pairs.join(x, "a", "left").join(y, "b", "left").select("a", "b", "n_a", "n_b", "of_a", "of_b").mapInArrow(run, "a long, b long")


def _verified(pairs: DataFrame, rows: DataFrame, marks: DataFrame, size: int, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b) whose whole sets are similar enough."""
    spark = pairs.sparkSession
    pairs = reuse(spark, _likely(pairs, marks, percent))
    needed = reuse(spark, pairs.select(F.explode(F.array("a", "b")).alias("row")).distinct().join(
        marks.select("row", "id", "digest"), "row"))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            own = [x.view(np.int64) for x in shingle_sets(batch.column("text"), size)]
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(own, pa.list_(pa.int64()))], ["row", "shingles"])

    held = reuse(spark, rows.join(if_small(needed, F.lit(BY_DIGEST)), ["id", "digest"]).select("row", "text").mapInArrow(
        sets, "row long, shingles array<long>"))
    x, y = (held.select(F.col("row").alias(c), F.col("shingles").alias(f"of_{c}")) for c in "ab")
    shared = F.size(F.array_intersect("of_a", "of_b"))
    union = F.size("of_a") + F.size("of_b") - shared
    return reuse(spark, pairs.join(x, "a").join(y, "b").where(shared * 100 >= union * percent).select("a", "b").distinct())


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents that are linked by similar texts.

    Two documents are linked if the Jaccard similarity of their sets of
    ``size``-word shingles, A-Z in lower case, is at least ``percent`` %.
    Returns ``id_col``, ``n_shingles``, ``component_id`` (the smallest id that
    can be reached by links) and ``text_md5``. Texts that are null or hold no
    words have no shingles and no links. Documents without an id are linked like
    others; their component has no id if none of it has. Rows that repeat an id
    are documents of their own.
    """
    spark = docs.sparkSession
    short_batches(spark)
    rows = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("id"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("text")).withColumn("digest", F.md5("text"))
    frequent = frequent_classes(rows, size)

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            own = [*shingle_sets(batch.column("text"), size)]
            usual = [int(100 * np.mean(~frequent[(x >> np.uint64(64 - CLASS_BITS)).astype(np.int64)])) if len(x) else 0 for x in own]
            sketches = [_sketch(x) for x in own]
            short = np.array([_fold(x, SKETCH * 8).view(np.int64) for x in sketches])
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("digest"), pa.array([len(x) for x in own], pa.int64()),
                 pa.array([hashlib.md5(x.tobytes()).digest() for x in own], pa.binary()), pa.array(usual, pa.int64()),
                 pa.array([index_keys(x, frequent, percent).view(np.int64) for x in own], pa.list_(pa.int64())),
                 pa.array([x.tobytes() for x in sketches], pa.binary()), *(pa.array(short[:, k]) for k in range(SKETCH))], names)

    names = ["id", "digest", "n", "set", "own", "keys", "sketch", *(f"s{k}" for k in range(SKETCH))]
    marks = reuse(spark, rows.mapInArrow(mark, "id long, digest string, n long, set binary, own long, keys array<long>, sketch binary, "
                                         + ", ".join(f"s{k} long" for k in range(SKETCH))).withColumn("row", F.monotonically_increasing_id()))
    classes = reuse(spark, marks.groupBy("set").agg(F.min("id").alias("least"), F.min("row").alias("row")))
    single = marks.join(if_small(classes.select("row"), F.lit(BY_ROW)), "row", "left_semi")
    traits = single.select("row", F.struct("n", *(f"s{k}" for k in range(SKETCH))).alias("trait"))
    # The text with the fewest rare shingles comes first, as the likely origin of its group.
    entries = single.select(F.explode("keys").alias("key"), (F.shiftleft("own", ROW_BITS) + F.col("row")).alias("entry"))
    origins = reuse(spark, entries.groupBy("key").agg(F.min("entry").alias("origin"), F.count(F.lit(1)).alias("texts"))
                    .where("texts > 1").select("key", "origin", (F.col("texts") > 2).alias("many")))
    row = (1 << ROW_BITS) - 1
    entries = reuse(spark, entries.join(origins, "key").select(
        "key", "many", F.col("entry").bitwiseAND(row).alias("row"), F.col("origin").bitwiseAND(row).alias("origin")))

    pairs = entries.where("row != origin").select(F.col("row").alias("a"), F.col("origin").alias("b")).distinct()
    pairs = pairs.join(traits.select(F.col("row").alias("a"), F.col("trait").alias("x")), "a").join(
        traits.select(F.col("row").alias("b"), F.col("trait").alias("y")), "b").where(_close(percent)).select("a", "b")
    links = _verified(pairs, rows, single, size, percent)
    groups = reuse(spark, components(links))

    apart = entries.where("many").select("key", "row").join(groups.withColumnRenamed("node", "row"), "row", "left").select(
        "key", "row", F.coalesce("component", "row").alias("group"))
    mixed = apart.groupBy("key").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high")
    apart = reuse(spark, apart.join(mixed.select("key"), "key", "left_semi").join(traits, "row"))
    x, y = (apart.select("key", F.col("row").alias(r), F.col("trait").alias(t), F.col("group").alias(g))
            for r, t, g in (("a", "x", "group_a"), ("b", "y", "group_b")))
    pairs = x.join(y, "key").where((F.col("group_a") < F.col("group_b")) & _close(percent)).select("a", "b").distinct()
    more = _verified(pairs, rows, single, size, percent)
    groups = components(groups.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(more))

    named = classes.join(groups.withColumnRenamed("node", "row"), "row", "left").select(
        "set", "least", F.coalesce("component", "row").alias("group"))
    named = named.join(named.groupBy("group").agg(F.min("least").alias("component_id")), "group").select("set", "component_id")
    known = {c: F.when(F.col(c) != NO_ID, F.col(c)) for c in ("id", "component_id")}
    return marks.join(named, "set").select(
        known["id"].alias(id_col), F.col("n").alias("n_shingles"),
        F.when(F.col("n") == 0, known["id"]).otherwise(known["component_id"]).alias("component_id"), F.col("digest").alias("text_md5"))


def drop_near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80, id_col: str = "doc_id",
                         text_col: str = "text") -> DataFrame:
    """The documents with one of each group of near duplicates, that with the smallest id.

    Documents without an id stay. Rows that repeat both id and text stay or go
    together; exact deduplication before this step leaves one of them.
    """
    gone = reuse(docs.sparkSession, near_duplicates(docs, size, percent, id_col, text_col).where(
        F.col(id_col) != F.col("component_id")).select(F.col(id_col).alias("gone_id"), "text_md5").distinct())
    text_md5 = F.md5(F.coalesce(F.col(f"`{text_col}`"), F.lit("")))
    return docs.join(if_small(gone, F.lit(BY_DIGEST)), (docs[id_col] == F.col("gone_id")) & (text_md5 == F.col("text_md5")), "left_anti")
