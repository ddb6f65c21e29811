"""Prepare a document corpus for training a language model.

Toxic documents go, then repeats of lines that many documents share, then all but
one of each group of near-duplicates; personal data is masked, and what is left is
packed into token sequences. Each stage writes its result for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.llm.columns import stored
from tillflow.llm.line_dedup import LineIndex, drop_repeated_lines
from tillflow.llm.near_duplicates import one_of_each
from tillflow.llm.packing import pack
from tillflow.llm.personal_data import mask_personal_data
from tillflow.llm.queries import tokenizer_file
from tillflow.llm.toxicity import labelled_documents, without_toxic
from tillflow.sources.tables import read_table


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the labelled examples don't show to be toxic."""
    known = labelled_documents(spark, docs, read_table(spark, sf_dir, "labels"))
    return without_toxic(spark, docs, known)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with each line that ten or more share left only in the first; ones left empty by that go.

    So one full copy of a text that many documents repeat stays.
    """
    names = docs.columns
    left = drop_repeated_lines(docs, LineIndex.build(spark, docs, min_docs=10), keep_first=True)
    left = left.where((F.col("n_dropped") == 0) | (F.btrim("text", F.lit(" \n\t\r")) != ""))
    return left.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(*names)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles."""
    return one_of_each(spark, docs, words=5, percent=80)


def personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with e-mail and IP addresses, card and phone numbers masked."""
    names, masked = docs.columns, mask_personal_data(docs)
    return masked.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(*names)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every piece of every document with its token ids and its place in a sequence."""
    return pack(spark, docs, tokenizer_file("word_bpe_49k.json"), capacity=2048)


STAGES = [
    ("toxicity", toxicity),
    ("line_dedup", line_dedup),
    ("near_duplicates", near_duplicates),
    ("personal_data", personal_data),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(spark, stage(spark, docs, sf_dir), name)
    return docs
