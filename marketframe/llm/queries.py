"""The operators applied to stored tables: each function takes a session and the folder that holds the tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.llm import alignment, bpe, exact_dedup, jaccard, language, mixing, packing, personal, quality, repeats, warc
from marketframe.session import new_output_dir

TOKENIZER = "byte_bpe_50k.json"
PIECES = "piece_bpe_32k.model"


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def tokenizer_file() -> str:
    """The byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def _fold(folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % folds


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of 90 % between their 3-word shingles."""
    return jaccard.near_duplicates(documents(spark, tables_dir), size=3, percent=90)


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, positions and a digest of the personal data in each document."""
    docs = documents(spark, tables_dir)
    found = personal.find_personal_data(docs, personal.train(docs)).select("doc_id", "base_spans", "spans")

    def joined(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("base_spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = [count(kind) for kind in personal.KINDS]
    return found.select("doc_id", *counts, F.sha2(joined("base_spans"), 256).alias("base_sha256"), joined("spans").alias("spans"))


def unrepeated_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without passages that occur earlier."""
    kept = repeats.remove_repeats(documents(spark, tables_dir))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pieces of all documents in training sequences of 2048 tokens."""
    return packing.pack(documents(spark, tables_dir), tokenizer_file()).drop("ids")


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of each document by a model that saw no label of every fifth one."""
    docs = documents(spark, tables_dir).select("doc_id", "text", (_fold(5) == 0).alias("held_out"))
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    model = quality.train(docs.where("not held_out").join(labels, "doc_id", "left"))
    scored = quality.score_quality(docs, model, score_col="score")
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of each document by a model that saw none of every fourth one."""
    docs = documents(spark, tables_dir).select("doc_id", "text", "lang", (_fold(4) == 2).alias("held_out"))
    model = language.train(docs.where("not held_out"))
    found = language.predict_languages(docs.select("doc_id", "text", "held_out"), model, score_col="score")
    return found.select("doc_id", "held_out", "lang_pred", "score")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to web archives and list the records read back from them."""
    path = new_output_dir(spark, "warc")
    warc.write_archives(spark.read.parquet(f"{tables_dir}/pages.parquet"), path)
    return warc.read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def equal_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document of each group of equal texts stays."""
    return exact_dedup.copy_groups(documents(spark, tables_dir))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document a mix by source weights takes."""
    return mixing.mix_plan(documents(spark, tables_dir))


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token ids of each document and the text decoded from them, as digests."""
    tokens = bpe.decode(bpe.encode(documents(spark, tables_dir), tokenizer_file()), tokenizer_file())
    ids = F.array_join(F.col("ids").cast("array<string>"), ",")
    return tokens.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"),
                         F.sha2("text", 256).alias("decoded_sha256"))


def aligned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two tokenizers line up in each document, and how common its links are."""
    pieces = os.path.join(os.environ["TOKENIZER_DIR"], PIECES)
    found = alignment.align_tokens(documents(spark, tables_dir), tokenizer_file(), pieces)
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    return alignment.count_links(found.select("doc_id", *alignment.COUNTS, digest, "links")).select(
        "doc_id", *alignment.COUNTS, "n_best", "count_sum", "groups_sha256")
