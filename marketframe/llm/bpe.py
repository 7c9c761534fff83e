"""Encode and decode texts with a byte-level BPE vocabulary through a table of distinct words.

Texts are cut into words where the tokenizer starts a new piece anyway, so the
ids of the words in a row are the ids of the text. Words that recur are encoded
once for the whole corpus, as a table of bounded size that every task joins to
its words by position. Words that the table lacks are too rare to gain from a
shuffle to a common place and back; they are encoded where they stand, once for
all texts of a slice.
"""

from __future__ import annotations

import functools
import itertools
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from marketframe.llm.small import bounded_sample
from marketframe.llm.words import expand, hashes, short_batches, slices, text_of

SAMPLE_ROWS = 20_000
TABLE_WORDS = 500_000
TABLE_WORD_BYTES = 64
MISSING = -1
GUESS_BITS = 20
# How byte-level BPE splits texts before it merges bytes.
WORD_PARTS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PLAIN_WORD = re.compile(rb"[\x00-\xD3]*")  # all characters below U+0500, which every Unicode version sorts alike
# First bytes of characters that can be blanks beyond ASCII: a run of blanks must stay in one piece.
WIDE_BLANKS = (0xC2, 0xE1, 0xE2, 0xE3)


@dataclass
class CutTexts:
    """Texts cut into words: word k is ``raw[start[k]:end[k]]``, text i has the words from ``first[i]`` to ``first[i + 1]``."""

    raw: bytes
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    hashes: np.ndarray

    def words(self, at: np.ndarray) -> list[bytes]:
        return [self.raw[a:b] for a, b in zip(self.start[at].tolist(), self.end[at].tolist(), strict=True)]


def _joined(ids: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """All ids in one array, and where each word's begin and the last one's end."""
    bounds = np.zeros(len(ids) + 1, np.int64)
    np.cumsum(np.fromiter(map(len, ids), np.int64, len(ids)), out=bounds[1:])
    return np.fromiter(itertools.chain.from_iterable(ids), np.int32, int(bounds[-1])), bounds


class WordTable:
    """Ids of many words, numbered from the most frequent on and found by their 64-bit hashes."""

    def __init__(self, words: pa.Array, ids: np.ndarray, bounds: np.ndarray):
        text = text_of(words)
        keys = hashes(text.running(), text.offsets[:-1], text.offsets[1:])
        self.number = np.argsort(keys).astype(np.int32)
        self.keys = keys[self.number]
        self.ids, self.bounds = ids, bounds
        # Where to look first: of the words whose hashes begin alike, the most frequent one.
        place = np.empty(len(keys), np.int32)
        place[self.number] = np.arange(len(keys), dtype=np.int32)
        self.guess = np.zeros(1 << GUESS_BITS, np.int32)
        self.guess[(keys >> np.uint64(64 - GUESS_BITS))[::-1]] = place[::-1]

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """Number of each word in the table, ``MISSING`` for those that it lacks."""
        if not len(self.keys):
            return np.full(len(keys), MISSING, np.int32)
        at = self.guess[keys >> np.uint64(64 - GUESS_BITS)]
        other = np.flatnonzero(self.keys[at] != keys)
        at[other] = np.minimum(np.searchsorted(self.keys, keys[other]), len(self.keys) - 1)
        found = self.number[at]
        found[other[self.keys[at[other]] != keys[other]]] = MISSING
        return found


def in_a_row(table: WordTable, numbers: np.ndarray, ids: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ids of the numbered words one after the other, and how many ids precede each word.

    Numbers beyond the table's are those of further words, whose ids lie in ``ids`` between their ``bounds``.
    """
    size, held = len(table.bounds) - 1, len(table.ids)
    other = np.flatnonzero(numbers >= size)
    inside = numbers.copy()
    inside[other] = 0
    start = table.bounds[inside] if size else np.zeros(len(numbers), np.int64)
    many = table.bounds[inside + 1] - start if size else np.zeros(len(numbers), np.int64)
    start[other] = bounds[numbers[other] - size] + held
    many[other] = bounds[numbers[other] - size + 1] - start[other] + held
    at, _ = expand(start, many)
    far = np.flatnonzero(at >= held)
    more = ids[at[far] - held]
    at[far] = 0
    found = table.ids[at] if held else np.zeros(len(at), np.int32)
    found[far] = more
    return found, np.concatenate([[0], np.cumsum(many)])


def piece_bytes(tokenizer: "Tokenizer") -> list[bytes]:
    """The bytes that each id stands for.

    In a byte-level vocabulary every byte is a visible character: those of
    Latin-1 that can be seen are themselves, the others follow from U+0100 on.
    """
    seen = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in seen]
    of = {chr(b): b for b in seen} | {chr(256 + k): b for k, b in enumerate(hidden)}
    added = {i: t.content for i, t in tokenizer.get_added_tokens_decoder().items()}
    pieces = [b""] * (max(tokenizer.get_vocab().values()) + 1)
    for token, i in tokenizer.get_vocab().items():
        pieces[i] = added[i].encode() if i in added else bytes(of[c] for c in token)
    return pieces


class WordEncoder:
    """Cuts texts into words and encodes words by the tokenizer in ``path``.

    Without ``special_tokens``, their strings in a text are like any other.
    """

    def __init__(self, path: str, special_tokens: bool = True):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task per core already
        import tiktoken
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        added = {i: t.content for i, t in self.tokenizer.get_added_tokens_decoder().items()}
        self.tokenizer.encode_special_tokens = not special_tokens
        found = b"|".join(re.escape(t.encode()) for t in added.values())
        self.special = re.compile(found) if found and special_tokens else None
        self.pieces = piece_bytes(self.tokenizer)
        ranks = {piece: i for i, piece in enumerate(self.pieces) if piece and i not in added}
        self.plain = tiktoken.Encoding("words", pat_str=WORD_PARTS, mergeable_ranks=ranks, special_tokens={})

    def cut(self, column: pa.Array) -> CutTexts:
        """Cut before every space that a visible character follows, unless a special token starts there."""
        text = text_of(column)
        data, offsets = text.data, text.offsets
        raw = data.tobytes()
        after = np.append(data[1:], np.uint8(0)) if len(data) else data
        cut = (data == 32) & (after > 32)
        spaces = np.flatnonzero(cut)
        cut[spaces[np.isin(after[spaces], WIDE_BLANKS)]] = False
        for found in self.special.finditer(raw) if self.special else ():
            cut[max(0, found.start() - 1)] = False
        filled = np.diff(offsets) > 0
        last = offsets[1:][filled] - 1
        cut[last] = False
        cut[offsets[:-1][filled]] = True
        start = np.flatnonzero(cut)
        end = np.append(start[1:], len(data))[:len(start)]
        return CutTexts(raw, start, end, np.searchsorted(start, offsets), hashes(text.running(), start, end))

    def ids(self, words: list[bytes]) -> list[list[int]]:
        """Ids of each word. Words of Latin, Greek and Cyrillic letters take a faster encoder of the same vocabulary."""
        found = [self.plain.encode_ordinary(w.decode()) if PLAIN_WORD.fullmatch(w) else None for w in words]
        rest = [k for k, ids in enumerate(found) if ids is None or self.special and self.special.search(words[k])]
        for k, e in zip(rest, self.tokenizer.encode_batch_fast([words[k].decode() for k in rest], add_special_tokens=False), strict=True):
            found[k] = e.ids
        return found

    def encode(self, column: pa.Array, table: WordTable) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row and where each text's begin; words that the table lacks are encoded here."""
        cut = self.cut(column)
        numbers = table.numbers(cut.hashes)
        rest = np.flatnonzero(numbers == MISSING)
        _, where, of = np.unique(cut.hashes[rest], return_index=True, return_inverse=True)
        numbers[rest] = len(table.bounds) - 1 + of
        found, before = in_a_row(table, numbers, *_joined(self.ids(cut.words(rest[where]))))
        return found, before[cut.first]


@functools.cache
def encoder(path: str, special_tokens: bool = True) -> WordEncoder:
    return WordEncoder(path, special_tokens)


def word_table(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
               sample_rows: int = SAMPLE_ROWS, words: int = TABLE_WORDS, special_tokens: bool = True) -> WordTable:
    """The ``words`` most frequent words of about ``sample_rows`` documents, with their ids.

    The sample only decides which words are looked up in the table; ids never
    depend on it. Words of more than ``TABLE_WORD_BYTES`` stay out, which
    bounds the table's size.
    """
    sample = bounded_sample(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), "id", sample_rows)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            cut = encoder(tokenizer_file, special_tokens).cut(batch.column("text"))
            _, where, many = np.unique(cut.hashes, return_index=True, return_counts=True)
            short = (cut.end - cut.start)[where] <= TABLE_WORD_BYTES
            yield pa.RecordBatch.from_arrays([pa.array(cut.words(where[short]), pa.binary()), pa.array(many[short])], ["word", "n"])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = encoder(tokenizer_file, special_tokens).ids(batch.column("word").to_pylist())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(ids, pa.list_(pa.int32()))], ["word", "n", "ids"])

    counts = sample.select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    frequent = counts.orderBy(F.desc("n"), "word").limit(words)
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    kept = frequent.repartition(parts, "word").mapInArrow(encode, "word binary, n long, ids array<int>").toArrow()
    kept = kept.sort_by([("n", "descending"), ("word", "ascending")]).combine_chunks()
    ids = pa.concat_arrays([pa.array([], pa.list_(pa.int32())), *kept["ids"].chunks])
    return WordTable(kept["word"].cast(pa.string()), ids.flatten().to_numpy(), ids.offsets.to_numpy().astype(np.int64))


def encode(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
           table: WordTable | None = None) -> DataFrame:
    """Token ids of every text, as the tokenizer gives them without adding special tokens.

    Returns ``id_col`` and ``ids`` (array of int), one row per row of ``docs``.
    Null and empty texts have no ids. Special tokens written out in a text
    become their ids. Repeated rows and ids are encoded each by itself; other
    columns are ignored.
    """
    table = table or word_table(docs, tokenizer_file, id_col, text_col)
    docs = docs.select(F.col(id_col).alias(id_col), F.col(text_col).alias("_text"))
    short_batches(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "_text"):
            ids, bounds = encoder(tokenizer_file).encode(batch.column("_text"), table)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.ListArray.from_arrays(bounds.astype(np.int32), pa.array(ids))], [id_col, "ids"])

    return docs.mapInArrow(run, StructType([docs.schema[id_col], StructField("ids", ArrayType(IntegerType()))]))


def decode(tokens: DataFrame, tokenizer_file: str, ids_col: str = "ids", text_col: str = "text") -> DataFrame:
    """Add the text that each row's ids stand for, special tokens included.

    The pieces of all ids are a table as small as the vocabulary, so every task
    joins them to its ids by itself. Null ids give an empty text; bytes that
    are no UTF-8 become replacement characters.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        piece = encoder(tokenizer_file).pieces.__getitem__
        for batch in batches:
            ids = batch.column(ids_col)
            texts = [b"".join(map(piece, row.values.to_numpy().tolist() if row.is_valid else [])).decode("utf-8", "replace") for row in ids]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, text_col])

    return tokens.mapInArrow(run, StructType([*tokens.schema, StructField(text_col, StringType())]))
