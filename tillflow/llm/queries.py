"""The corpus operators over the stored tables, one result table each.

Every job takes (spark, tables_dir) and covers all rows and whole texts. Vocabulary
files come from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.llm import (
    balanced_packing,
    byte_bpe,
    exact_top_k,
    lengths,
    line_dedup,
    multi_index,
    near_duplicates,
    packing,
    token_files,
    toxicity,
)
from tillflow.llm import personal_data as personal_data_spans
from tillflow.sources.tables import read_table


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents").select("doc_id", "text")


def length_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents and tokens kept and cut for every context limit, from exact encoded lengths."""
    counted = lengths.token_counts(_documents(spark, tables_dir), tokenizer_file("word_bpe_49k.json"))
    return lengths.length_histogram(counted)


def byte_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of each text's byte-level token ids and of the bytes they decode to."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    return byte_bpe.encode(_documents(spark, tables_dir), ranks, decoded=True).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        F.crc32(F.array_join("offsets", ",")).alias("offsets_crc32"),
    )


def token_file_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the corpus as wavelet files of token ids and report each document as read back."""
    files = token_files.write_files(spark, _documents(spark, tables_dir), tokenizer_file("word_bpe_49k.json"))
    return token_files.read_documents(files).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every document piece in sequences of at most 2,048 tokens."""
    packed = packing.pack(spark, _documents(spark, tables_dir), tokenizer_file("word_bpe_49k.json"))
    return packed.select(
        "doc_id", "piece", "start", F.col("length").cast("long").alias("length"),
        F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset",
    )


def balanced_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every document piece in full sequences of 2,048 tokens that cost about the same to train on."""
    packed = balanced_packing.pack_balanced(spark, _documents(spark, tables_dir), tokenizer_file("word_bpe_49k.json"))
    return packed.withColumn("ids", F.crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def lines_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each text without the lines that ten documents or more share."""
    docs = _documents(spark, tables_dir)
    index = line_dedup.LineIndex.build(spark, docs, min_docs=10)
    return line_dedup.drop_repeated_lines(docs, index).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose two-word shingles agree to 80 % or more."""
    groups = near_duplicates.near_duplicates(spark, _documents(spark, tables_dir), words=2, percent=80)
    return groups.select(
        "doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")
    )


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every text, learnt from three of four labelled documents and tested on the fourth."""
    docs = _documents(spark, tables_dir)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    labels = read_table(spark, tables_dir, "labels").where(~held_out)
    known = toxicity.labelled_documents(spark, docs, labels)
    return toxicity.score_toxicity(spark, docs, known).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"),
        "evidence",
    )


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of e-mail and IP addresses, card and phone numbers in every text."""
    found = personal_data_spans.find_personal_data(_documents(spark, tables_dir))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def joined(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    digest = F.sha2(joined("base"), 256).alias("base_sha256")
    return found.select("doc_id", *map(count, personal_data_spans.KINDS), digest, joined("spans").alias("spans"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """About the 20 nearest vectors of every twentieth vector id."""
    return multi_index.nearest_neighbours(spark, read_table(spark, tables_dir, "embeddings"), every=20, k=20)


def exact_nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 5 largest whole-number inner products of every fiftieth vector id."""
    return exact_top_k.exact_top_k(spark, read_table(spark, tables_dir, "embeddings"), every=50, k=5)
