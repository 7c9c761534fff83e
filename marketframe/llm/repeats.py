"""Remove passages that occur earlier in the corpus, found with suffix automata.

A window of 20 words that occurs twice contains the same 6-word run as its
minimiser both times, so only runs that occur more than once need a closer
look. The stretches of text around them are the reference: all stretches that
share such a run meet in one shard. Each shard builds a suffix automaton of the
stretches it has seen, in the order of the documents, and streams the next one
through it. The matching statistics say where a window has occurred before, and
only words that the automaton doesn't know yet are added to it. The reference
grows with the corpus, so its shards are built where their stretches arrive
instead of being broadcast.

Runs that very many documents share, or that share their first document with
very many others, are dealt out over several shards. What is new in each of
them is then compared window by window: only equal windows meet, and of these
only the earliest place is kept.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.llm.small import if_small
from marketframe.llm.words import expand, hashes, run_hashes, short_batches, slices, text_of, words_of
from marketframe.session import reuse

WINDOW = 20
RUN = 6
SHARD_OCCURRENCES = 500  # occurrences of one run that go to one shard
SHARD_TOTAL = 8000  # occurrences of all runs that go to one shard


class SuffixAutomaton:
    """Suffix automaton of a growing sequence of integers."""

    def __init__(self):
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length, self.last, self.parts = [-1], [0], 0, 0

    def match(self, words: list[int]) -> list[int]:
        """Matching statistics: the longest known run that ends at each word."""
        following, link, length = self.next, self.link, self.length
        state = known = 0
        out = []
        for word in words:
            while state and word not in following[state]:
                state = link[state]
                known = length[state]
            if word in following[state]:
                state = following[state][word]
                known += 1
            out.append(known)
        return out

    def add(self, words: list[int]) -> list[int]:
        """Append words behind a separator; the longest run ending at each word that ended earlier too."""
        self.parts += 1
        self._extend(-self.parts)
        return [self._extend(word) for word in words]

    def _extend(self, word: int) -> int:
        following, link, length = self.next, self.link, self.length
        new, at = len(length), self.last
        following.append({})
        length.append(length[at] + 1)
        link.append(0)
        self.last = new
        while at >= 0 and word not in following[at]:
            following[at][word] = new
            at = link[at]
        if at < 0:
            return 0
        old = following[at][word]
        if length[old] != length[at] + 1:
            copy = len(length)
            following.append(following[old].copy())
            length.append(length[at] + 1)
            link.append(link[old])
            link[old] = copy
            while at >= 0 and following[at].get(word) == old:
                following[at][word] = copy
                at = link[at]
            old = copy
        link[new] = old
        return length[old]


def _ranges(ends: Iterable[int]) -> Iterator[tuple[int, int]]:
    """Word ranges covered by the windows with the given last words, for each run of neighbouring windows."""
    first = last = None
    for end in ends:
        if last is not None and end == last + 1:
            last = end
            continue
        if last is not None:
            yield first - WINDOW + 1, last + 1
        first = last = end
    if last is not None:
        yield first - WINDOW + 1, last + 1


def _minimisers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hashes of the runs with the least hash in a window, for each row."""
    width = WINDOW - RUN + 1
    for batch in slices(batches, "text"):
        text = text_of(batch.column("text"))
        words = words_of(text)
        runs = run_hashes(hashes(text.running(), words.start, words.end), RUN)
        count = words.counts()
        row = np.repeat(np.arange(len(count)), np.maximum(count - WINDOW + 1, 0))
        windows, _ = expand(words.first[:-1], np.maximum(count - WINDOW + 1, 0))
        picked = np.zeros(len(runs), bool)
        if len(windows):
            least = np.lib.stride_tricks.sliding_window_view(runs, width)
            at = np.empty(len(windows), np.int64)
            for k in range(0, len(windows), 1 << 16):
                at[k:k + (1 << 16)] = least[windows[k:k + (1 << 16)]].argmin(axis=1)
            picked[windows + at] = True
        where = np.flatnonzero(picked)
        owner = np.searchsorted(words.first, where, side="right") - 1
        bounds = np.searchsorted(owner, np.arange(len(count) + 1)).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), batch.column("digest"),
             pa.ListArray.from_arrays(bounds, pa.array(runs[where].view(np.int64))),
             pa.ListArray.from_arrays(bounds, pa.array((where - words.first[owner]).astype(np.int32)))],
            ["id", "digest", "runs", "places"])


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut out the text around repeated runs: its word hashes, once for each shard that it goes to."""
    around = WINDOW - RUN
    for batch in slices(batches, "text"):
        text = text_of(batch.column("text"))
        words = words_of(text)
        key = hashes(text.running(), words.start, words.end).view(np.int64)
        out = []
        for i, (row, id_, runs) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("row", "id", "shared")), strict=True)):
            base, count = int(words.first[i]), int(words.first[i + 1] - words.first[i])
            open_: dict[tuple, list[int]] = {}
            for run in sorted(runs, key=lambda r: r["place"]):
                shard = run["home"], run["spread"], run["salt"]
                low, high = max(0, run["place"] - around), min(count, run["place"] + WINDOW)
                if shard in open_ and low <= open_[shard][1]:
                    open_[shard][1] = high
                    continue
                if shard in open_:
                    out.append((*shard, id_, row, *open_[shard], base))
                open_[shard] = [low, high]
            out += [(*shard, id_, row, *span, base) for shard, span in open_.items()]
        home, spread, salt, id_, row, low, high, base = zip(*out, strict=True) if out else [()] * 8
        yield pa.RecordBatch.from_arrays(
            [pa.array(home, pa.int64()), pa.array(spread, pa.int32()), pa.array(salt, pa.int32()), pa.array(id_, pa.int64()),
             pa.array(row, pa.int64()), pa.array(low, pa.int32()),
             pa.array([key[b + a:b + z].tobytes() for a, z, b in zip(low, high, base, strict=True)], pa.binary())],
            ["home", "spread", "salt", "id", "row", "start", "words"])


STRETCH = "home long, spread int, salt int, id long, row long, start int, words binary"
FOUND = f"{STRETCH}, end int"
WINDOWS = "home long, window long, id long, row long, start int"


def _stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stream sorted stretches through the automaton of their shard.

    Gives repeated ranges (``start`` to ``end``, no words) and, where a run is
    spread over shards, the stretches that were new to this one.
    """
    shard, automaton, last = None, SuffixAutomaton(), None
    schema = pa.schema([("home", pa.int64()), ("spread", pa.int32()), ("salt", pa.int32()), ("id", pa.int64()),
                        ("row", pa.int64()), ("start", pa.int32()), ("words", pa.binary()), ("end", pa.int32())])
    for batch in batches:
        out = []
        for r in batch.to_pylist():
            if (r["home"], r["spread"], r["salt"]) != shard:
                shard, automaton, last = (r["home"], r["spread"], r["salt"]), SuffixAutomaton(), None
            if last == (last := (r["row"], r["start"])):  # a row that repeats id and text
                continue
            words = np.frombuffer(r["words"], np.int64).tolist()
            known = automaton.match(words) if automaton.parts else [0] * len(words)
            repeated = {e for e, n in enumerate(known) if n >= WINDOW}
            for low, high in list(_ranges(e for e in range(WINDOW - 1, len(words)) if e not in repeated)):
                earlier = automaton.add(words[low:high])
                repeated.update(low + e for e, n in enumerate(earlier) if n >= WINDOW)
                if r["spread"] > 1:
                    out.append(r | {"start": r["start"] + low, "words": r["words"][low * 8:high * 8], "end": None})
            out += [r | {"start": r["start"] + low, "words": None, "end": r["start"] + high} for low, high in _ranges(sorted(repeated))]
        yield pa.RecordBatch.from_pylist(out, schema)


def _through_automata(stretches: DataFrame) -> DataFrame:
    shard = ["home", "spread", "salt"]
    parts = int(stretches.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return stretches.repartition(parts, *shard).sortWithinPartitions(*shard, "id", "row", "start").mapInArrow(_stream, FOUND)


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash and place of each window in the given stretches."""
    for batch in batches:
        found = [run_hashes(np.frombuffer(words, np.uint64), WINDOW) for words in batch.column("words").to_pylist()]
        many = np.array([len(f) for f in found], np.int64)
        start, owner = expand(batch.column("start").to_numpy().astype(np.int64), many)
        home, id_, row = (batch.column(c).take(pa.array(owner)) for c in ("home", "id", "row"))
        window = np.concatenate([np.zeros(0, np.uint64), *found]).view(np.int64)
        yield pa.RecordBatch.from_arrays([home, pa.array(window), id_, row, pa.array(start.astype(np.int32))],
                                         ["home", "window", "id", "row", "start"])


def _later_windows(stretches: DataFrame) -> DataFrame:
    """Ranges (row, start, end) of the windows that an earlier place in ``stretches`` has too.

    Equal windows have the same run, and so the same home. No group of them is
    gathered: the earliest place is a minimum, taken before the shuffle too.
    """
    windows = stretches.select("home", "id", "row", "start", "words").mapInArrow(_windows, WINDOWS)
    place = F.struct("id", "row", "start")
    first = windows.groupBy("home", "window").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    first = reuse(stretches.sparkSession, first.select("home", "window", "first"))
    return windows.join(if_small(first, F.lit(5)), ["home", "window"]).where(place > F.col("first")).select(
        "row", "start", (F.col("start") + WINDOW).alias("end"))


def repeated_ranges(rows: DataFrame) -> DataFrame:
    """Word ranges of ``rows`` (id, digest, text) whose windows occur earlier: id, digest, ranges.

    Of rows with equal texts only the first is looked at; the others are
    repeated from end to end. Rows alike in id and text count as one.
    """
    spark = rows.sparkSession
    marks = reuse(spark, rows.mapInArrow(_minimisers, "id long, digest string, runs array<long>, places array<int>")
                  .withColumn("row", F.monotonically_increasing_id()))
    first = reuse(spark, marks.groupBy("digest").agg(F.min(F.struct("id", "row")).alias("first")))
    marked = marks.select("id", "digest", "row", F.size("runs").alias("n")).join(if_small(first), "digest")
    copies = marked.where("id > first.id and n > 0").select(
        "id", "digest", F.lit(0).alias("start"), F.lit((1 << 31) - 1).alias("end")).distinct()
    firsts = marks.join(if_small(first.select("first.row")), "row", "left_semi")
    runs = firsts.select("row", F.explode(F.arrays_zip("runs", "places")).alias("run")).select("row", "run.runs", "run.places")
    shared = reuse(spark, runs.groupBy("runs").agg(F.min("row").alias("home"), F.count(F.lit(1)).alias("n")).where("n > 1"))
    full = reuse(spark, shared.groupBy("home").agg(F.sum("n").alias("total")).where(F.col("total") > SHARD_TOTAL))
    shards = F.greatest(F.col("n") / SHARD_OCCURRENCES, F.col("total") / SHARD_TOTAL)  # without a total, by n alone
    shared = shared.join(if_small(full), "home", "left").select("runs", "home", (F.lit(1) + F.floor(shards)).cast("int").alias("spread"))
    shared = runs.join(shared, "runs").select(
        "row", F.struct(F.col("places").alias("place"), "home", "spread",
                        F.pmod(F.xxhash64("row"), "spread").cast("int").alias("salt")).alias("run"))
    shared = shared.groupBy("row").agg(F.collect_list("run").alias("shared")).join(marks.select("row", "id", "digest"), "row")
    shared = reuse(spark, shared)
    stretches = rows.join(shared, ["id", "digest"]).select("id", "row", "text", "shared").mapInArrow(
        _stretches, STRETCH)
    found = reuse(spark, _through_automata(stretches))
    later = _later_windows(found.where("words is not null"))
    ranges = found.where("end is not null").select("row", "start", "end").unionByName(later)
    ranges = ranges.join(marks.select("row", "id", "digest"), "row").select("id", "digest", "start", "end").unionByName(copies)
    return ranges.groupBy("id", "digest").agg(F.collect_set(F.struct("start", "end")).alias("ranges"))


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Take out each word that a window of 20 words covers which also starts earlier.

    Earlier means in a document with a smaller id, or before in the same one.
    Words are runs without blanks and are compared as they are. Windows are
    judged on the whole input, not on what is left. Returns ``id_col``,
    ``n_words``, ``n_removed`` and ``kept_text``, the other words joined by
    single spaces. Null texts have no words, rows without an id come after all
    others as one document, and rows that repeat id and text are treated alike.
    """
    short_batches(docs.sparkSession)
    last = (1 << 63) - 1
    rows = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(last)).alias("id"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("text")).withColumn("digest", F.md5("text"))
    ranges = reuse(docs.sparkSession, repeated_ranges(rows))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            total, gone, kept = [], [], []
            for text, spans in zip(batch.column("text").to_pylist(), batch.column("ranges").to_pylist(), strict=True):
                words = text.encode().split()
                keep = np.ones(len(words), bool)
                for span in spans or ():
                    keep[span["start"]:span["end"]] = False
                total.append(len(words))
                gone.append(len(words) - int(keep.sum()))
                kept.append(b" ".join(words if not gone[-1] else [words[i] for i in np.flatnonzero(keep)]).decode())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(total, pa.int64()), pa.array(gone, pa.int64()), pa.array(kept, pa.string())],
                ["id", "n_words", "n_removed", "kept_text"])

    return rows.join(if_small(ranges, F.size("ranges") * 2 + 4), ["id", "digest"], "left").select("id", "text", "ranges").mapInArrow(
        cut, "id long, n_words long, n_removed long, kept_text string").select(
        F.when(F.col("id") != last, F.col("id")).alias(id_col), "n_words", "n_removed", "kept_text")
