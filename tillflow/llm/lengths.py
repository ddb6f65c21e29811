"""Exact token-length histogram of a corpus and what it says about every context limit.

Documents are counted by encoded length, so all later work is on one row per
distinct length, however many documents there are.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillflow.llm.columns import add_columns
from tillflow.llm.encoding import piece_ids, read_tokenizer


def token_counts(docs: DataFrame, tokenizer_path: str, text: str = "text") -> DataFrame:
    """Add ``n_tokens``, the encoded length of each whole text (null: 0)."""
    tokenizer = read_tokenizer(tokenizer_path)

    def prepare():
        encoder = piece_ids(tokenizer)
        return lambda values: [pa.array([len(encoder.ids(value or "")) for value in values], pa.int64())]

    return add_columns(docs, [text], [T.StructField("n_tokens", T.LongType())], prepare)


def length_histogram(counted: DataFrame, length: str = "n_tokens") -> DataFrame:
    """One row per distinct length, ascending, with sums over shorter and longer documents.

    - ``n_tokens``, ``n_docs``: the length and its documents;
    - ``docs_over``, ``tokens_over``: documents longer than it and all their tokens;
    - ``tokens_kept``, ``tokens_cut``: what a context limit of this length keeps and cuts;
    - ``quantile``: the share of documents no longer than it.

    A limit between two lengths follows from the row below it: see ``at_limit``.
    Null lengths are left out; an empty table gives no rows.
    """
    counts = (
        counted.where(F.col(length).isNotNull())
        .groupBy(F.col(length).cast("long").alias("n_tokens"))
        .agg(F.count("*").alias("n_docs"))
    )
    # One row per distinct length reaches this window, at most as many as the longest document has tokens.
    longer = Window.orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    tokens = F.col("n_tokens") * F.col("n_docs")
    every = Window.orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (
        counts.withColumn("docs_over", F.coalesce(F.sum("n_docs").over(longer), F.lit(0)))
        .withColumn("tokens_over", F.coalesce(F.sum(tokens).over(longer), F.lit(0)))
        .withColumn("tokens_cut", F.col("tokens_over") - F.col("docs_over") * F.col("n_tokens"))
        .withColumn("tokens_kept", F.sum(tokens).over(every) - F.col("tokens_cut"))
        .withColumn("quantile", 1 - F.col("docs_over") / F.sum("n_docs").over(every))
        .select("n_tokens", "n_docs", "docs_over", "tokens_over", "tokens_kept", "tokens_cut", "quantile")
    )


def at_limit(histogram: DataFrame, limit: int) -> DataFrame:
    """Documents over a context limit and the tokens it keeps and cuts, for any limit."""
    over = F.col("n_tokens") > limit
    return histogram.agg(
        F.coalesce(F.sum(F.when(over, F.col("n_docs"))), F.lit(0)).alias("docs_over"),
        F.coalesce(F.sum(F.least("n_tokens", F.lit(limit)) * F.col("n_docs")), F.lit(0)).alias("tokens_kept"),
        F.coalesce(F.sum(F.when(over, (F.col("n_tokens") - limit) * F.col("n_docs"))), F.lit(0)).alias("tokens_cut"),
    )
