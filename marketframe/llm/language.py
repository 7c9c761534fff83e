"""Language identification by word frequencies with backoff to character n-grams.

A text's words are looked up in per-language frequency tables. A word that no
language knows is scored by its known n-grams of the longest length that has
any, from ``MAX_GRAM`` bytes down to one. Frequencies come from labelled
documents; the model is a few sorted arrays and travels to the tasks as such.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketframe.llm.small import bounded_sample
from marketframe.llm.words import Text, Words, expand, hashes, short_batches, slices, text_of, words_of
from marketframe.session import reuse

UNKNOWN = "und"
MAX_GRAM = 5
TRAIN_ROWS = 20_000
TABLE_ROWS = 60_000  # most frequent entries kept for each language and length


def _letters(column: pa.Array) -> tuple[Text, Words]:
    """Lower-case texts and their runs of ASCII letters and non-ASCII bytes."""
    text = text_of(pc.utf8_lower(column))
    d = text.data
    return text, words_of(text, gap=~(((d >= 97) & (d <= 122)) | (d >= 128)))


def _grams(start: np.ndarray, end: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of the n-byte runs inside the given words, and the word each lies in."""
    return expand(start, np.maximum(end - start - n + 1, 0))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of words (n = 0) and n-grams per language, summed for each slice."""
    for batch in slices(batches, "text"):
        text, words = _letters(batch.column("text"))
        running = text.running()
        langs, code = np.unique(np.asarray(batch.column("lang").to_pylist(), object).astype(str), return_inverse=True)
        lang = np.repeat(code, words.counts())
        found = [(0, hashes(running, words.start, words.end), lang)]
        for n in range(1, MAX_GRAM + 1):
            at, word = _grams(words.start, words.end, n)
            found.append((n, hashes(running, at, at + n), lang[word]))
        for n, key, of in found:
            for k, name in enumerate(langs):
                entry, seen = np.unique(key[of == k], return_counts=True)
                yield pa.RecordBatch.from_pydict({
                    "lang": pa.array([name] * len(entry), pa.string()), "n": np.full(len(entry), n, np.int32),
                    "key": entry.view(np.int64), "seen": seen.astype(np.int64)})


@dataclass
class LanguageModel:
    """For each length (0: whole words) sorted hashes and their log frequencies by language."""

    languages: list[str]
    keys: list[np.ndarray]
    logs: list[np.ndarray]

    def look_up(self, n: int, key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if not len(self.keys[n]):
            return np.zeros(len(key), np.int64), np.zeros(len(key), bool)
        at = np.minimum(np.searchsorted(self.keys[n], key), len(self.keys[n]) - 1)
        return at, self.keys[n][at] == key

    def word_scores(self, text: Text, words: Words) -> np.ndarray:
        """Log frequency of each word in each language; zeros if nothing of it is known."""
        running = text.running()
        at, known = self.look_up(0, hashes(running, words.start, words.end))
        out = np.zeros((len(at), len(self.languages)), np.float32)
        out[known] = self.logs[0][at[known]]
        left = np.flatnonzero(~known)
        for n in range(MAX_GRAM, 0, -1):
            if not len(left):
                break
            start, word = _grams(words.start[left], words.end[left], n)
            at, known = self.look_up(n, hashes(running, start, start + n))
            at, word = at[known], word[known]
            hits = np.bincount(word, minlength=len(left))
            some = hits > 0
            for k in range(len(self.languages)):
                total = np.bincount(word, self.logs[n][at, k], minlength=len(left))
                out[left[some], k] = total[some] / hits[some]
            left = left[~some]
        return out

    def predict(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Language and share of the belief in it for each text."""
        text, words = _letters(column)
        none = np.full(len(column), UNKNOWN, object), np.zeros(len(column))
        if not self.languages:
            return none
        sums = np.vstack([np.zeros(len(self.languages)), np.cumsum(self.word_scores(text, words), axis=0, dtype=np.float64)])
        totals = sums[words.first[1:]] - sums[words.first[:-1]]
        belief = np.exp(totals - totals.max(axis=1, keepdims=True))
        belief /= belief.sum(axis=1, keepdims=True)
        best = belief.argmax(axis=1)
        plain = np.concatenate([[0], np.cumsum((text.data >= 97) & (text.data <= 122))])
        lettered = np.diff(plain[text.offsets]) > 0
        for i in np.flatnonzero(~lettered & (np.diff(text.offsets) > 0)):
            lettered[i] = any(c.isalpha() for c in column[int(i)].as_py())
        return (np.where(lettered, np.asarray(self.languages, object)[best], none[0]),
                np.where(lettered, belief[np.arange(len(best)), best], 0.0))


def train(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id",
          train_rows: int = TRAIN_ROWS) -> LanguageModel:
    """Learn from about ``train_rows`` labelled documents, picked by a hash of the id.

    Rows without text or language are left out. Each language keeps its
    ``TABLE_ROWS`` most frequent words and n-grams of each length, so the model
    is bounded whatever the corpus holds.
    """
    labelled = labelled.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull())
    labelled = bounded_sample(labelled, id_col, train_rows)
    counts = reuse(labelled.sparkSession, labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
                   .mapInArrow(_count, "lang string, n int, key long, seen long")
                   .groupBy("lang", "n", "key").agg(F.sum("seen").alias("seen")))
    most = F.row_number().over(Window.partitionBy("lang", "n").orderBy(F.desc("seen"), "key"))
    kept = counts.where("seen > 1").withColumn("place", most).where(F.col("place") <= TABLE_ROWS).drop("place").toArrow()
    totals = {(r["lang"], r["n"]): r["total"] for r in counts.groupBy("lang", "n").agg(F.sum("seen").alias("total")).collect()}
    return _model(kept, totals)


def _model(kept: pa.Table, totals: dict[tuple[str, int], int]) -> LanguageModel:
    languages = sorted({lang for lang, _ in totals})
    lang = np.searchsorted(np.asarray(languages, str), np.asarray(kept["lang"].to_pylist(), str))
    length, key, seen = (kept[c].to_numpy() for c in ("n", "key", "seen"))
    keys, logs = [], []
    for n in range(MAX_GRAM + 1):
        own = length == n
        entries, at = np.unique(key[own].astype(np.int64).view(np.uint64), return_inverse=True)
        table = np.full((len(entries), len(languages)), 0.5)
        table[at, lang[own]] += seen[own]
        total = np.array([totals.get((name, n), 0) for name in languages]) + 0.5 * max(1, len(entries))
        keys.append(entries)
        logs.append(np.log(table / total).astype(np.float32))
    return LanguageModel(languages, keys, logs)


def predict_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text", lang_col: str = "lang_pred",
                      score_col: str = "lang_score") -> DataFrame:
    """Add the predicted language and its score (0 to 1) to every row of ``docs``.

    Texts that are null or hold no letter get ``und`` and score 0. Columns of
    ``docs`` with the names of the new ones are replaced; all others pass
    through. An empty table stays empty.
    """
    short_batches(docs.sparkSession)
    others = [c for c in docs.columns if c not in (lang_col, score_col)]
    schema = docs.select(others).schema.add(lang_col, "string").add(score_col, "double")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text_col):
            lang, score = model.predict(batch.column(text_col))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(lang, pa.string()), pa.array(score)],
                                             [*others, lang_col, score_col])

    return docs.select(others).mapInArrow(run, schema)
