"""Toxicity of whole texts, from the nearest labelled examples.

A bounded sample of labelled documents shows which terms go with the label:
words and their first letters, so that unseen endings count too. Every text
becomes a TF-IDF vector over these terms, with document frequencies counted
over the whole corpus. Its nearest examples by exact cosine come from inverted
lists in blocks, whose largest weights bound what a block can still offer. The
examples' votes, weighted by nearness and calibrated on the sample itself, are
the score; the examples are the evidence.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillflow.llm.columns import add_columns, drawn, own_names, slices, stored

NEIGHBOURS = 15
BLOCK = 64
_EDGES = re.compile(r"^\W+|\W+$")


def features(word: str) -> set[str]:
    """A word without marks at its ends, and its first four to six letters."""
    word = _EDGES.sub("", word.lower())
    return {word, *[f"{word[:n]}*" for n in (4, 5, 6) if len(word) > n]} if len(word) > 1 else set()


class Terms(dict):
    """word -> numbers of the vocabulary terms in it; forgets when it grows too large."""

    def __init__(self, vocabulary: list[str], limit: int = 300_000):
        super().__init__()
        self.numbers, self.limit = {term: at for at, term in enumerate(vocabulary)}, limit

    def __missing__(self, word: str) -> tuple[int, ...]:
        if len(self) > self.limit:
            self.clear()
        found = self[word] = tuple(self.numbers[x] for x in features(word) if x in self.numbers)
        return found

    def counts(self, text: str | None) -> Counter:
        return Counter(at for found in map(self.__getitem__, (text or "").split()) if found for at in found)


def telling_terms(examples: DataFrame, max_terms: int, least: float = 7.0) -> list[str]:
    """Terms whose share of toxic examples differs from the rest by ``least`` standard errors or more."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            by_label = (Counter(), Counter())
            for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                by_label[toxic].update({x for word in set((text or "").split()) for x in features(word)})
            terms = list(by_label[0] | by_label[1])
            found = [pa.array([own[x] for x in terms], pa.int64()) for own in by_label]
            yield pa.RecordBatch.from_arrays([pa.array(terms, pa.string()), *found], names=["term", "clean", "toxic"])

    n, base = examples.agg(F.count("*"), F.avg("toxic")).first()
    if not n or base in (0, 1):
        return []
    counted = examples.select("text", "toxic").mapInArrow(count, "term string, clean long, toxic long")
    summed = counted.groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    held = F.col("clean") + F.col("toxic")
    error = F.abs(F.col("toxic") - base * held) / F.sqrt(held * base * (1 - base))
    # A term in a few documents proves little, whatever its share.
    rows = summed.where(held >= 7).withColumn("error", error).where(F.col("error") >= least)
    return [row.term for row in rows.orderBy(F.desc("error"), "term").limit(max_terms).select("term").collect()]


def term_counts(docs: DataFrame, vocabulary: list[str]) -> DataFrame:
    """``docs`` with its texts replaced by their vocabulary terms and counts: terms, counts."""

    def prepare():
        own = Terms(vocabulary)

        def compute(texts: list) -> list[pa.Array]:
            found = [sorted(own.counts(text).items()) for text in texts]
            return [pa.array([[pair[i] for pair in row] for row in found], pa.list_(pa.int32())) for i in (0, 1)]

        return compute

    fields = [T.StructField(name, T.ArrayType(T.IntegerType())) for name in ("terms", "counts")]
    return add_columns(docs, ["text"], fields, prepare).drop("text")


def document_counts(counted: DataFrame, terms: int) -> DataFrame:
    """(term, n): how many documents hold each term; each task sends one row per term."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(terms, np.int64)
        for batch in batches:
            held += np.bincount(batch.column(0).flatten().to_numpy(), minlength=terms)
        found = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(held[found])], names=["term", "n"])

    return counted.select("terms").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))


class Neighbours:
    """Labelled TF-IDF vectors in inverted lists, cut into blocks of examples."""

    def __init__(self, idf: np.ndarray, rows: list[tuple[int, int, list[int], list[int]]]):
        self.idf = idf
        held = sorted(((tuple(terms), tuple(counts), label, doc) for doc, label, terms, counts in rows if terms))
        self.labels = np.array([row[2] for row in held], np.float64)
        self.doc_ids = [row[3] for row in held]
        bare = [label for _, label, terms, _ in rows if not terms]
        self.without = (sum(bare) + 0.5) / (len(bare) + 10)
        self.blocks = -(-len(held) // BLOCK)
        self.lists: dict[int, list[tuple[int, float]]] = {}
        for at, (terms, counts, _, _) in enumerate(held):
            for term, weight in zip(terms, self.vector(terms, counts), strict=True):
                self.lists.setdefault(term, []).append((at, weight))
        self.most = np.zeros((len(idf), self.blocks))
        for term, postings in self.lists.items():
            at, weights = map(np.array, zip(*postings, strict=True))
            np.maximum.at(self.most[term], at // BLOCK, weights)
            self.lists[term] = at, weights, np.searchsorted(at, np.arange(self.blocks + 1) * BLOCK)
        self.steps = None
        votes = [self.vote(terms, counts, apart=at)[0] for at, (terms, counts, _, _) in enumerate(held)]
        self.steps = rising(np.array(votes), self.labels)

    def vector(self, terms: tuple[int, ...], counts: tuple[int, ...]) -> np.ndarray:
        weights = (1 + np.log(counts)) * self.idf[list(terms)]
        return weights / np.sqrt((weights**2).sum())

    def nearest(self, terms, counts, apart: int = -1) -> list[tuple[float, int]]:
        """The examples of the largest cosines, ties to the first; ``apart`` takes no part."""
        terms, weights = list(terms), self.vector(terms, counts)
        bounds = weights @ self.most[terms]
        best: list[tuple[float, int]] = []
        for block in np.argsort(-bounds, kind="stable"):
            if bounds[block] <= 0 or len(best) == NEIGHBOURS and bounds[block] < -best[-1][0] - 1e-12:
                break
            scores = np.zeros(BLOCK)
            for term, weight in zip(terms, weights, strict=True):
                if term in self.lists:
                    at, own, starts = self.lists[term]
                    here = slice(starts[block], starts[block + 1])
                    scores[at[here] - block * BLOCK] += weight * own[here]
            found = [(-round(scores[i], 12), int(block * BLOCK + i)) for i in np.flatnonzero(scores)]
            best = sorted(best + [pair for pair in found if pair[1] != apart])[:NEIGHBOURS]
        return [(-score, at) for score, at in best]

    def vote(self, terms, counts, apart: int = -1) -> tuple[float, list[tuple[float, int]]]:
        found = self.nearest(terms, counts, apart)
        if not found:
            return self.without, found
        near = np.array([1 / (1.05 - cosine) for cosine, _ in found])
        return float(near @ self.labels[[at for _, at in found]] / near.sum()), found

    def score(self, terms, counts) -> tuple[float, list[tuple[float, int]]]:
        """Between 0 and 1, the share of toxic examples where the votes were alike."""
        if not terms or not len(self.labels):
            return self.without, []
        vote, found = self.vote(terms, counts)
        return (float(np.interp(vote, *self.steps)) if found else vote), found


def rising(votes: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rising steps from votes to label shares that fit best (pool adjacent violators)."""
    steps: list[list[float]] = []
    for vote in np.unique(votes):
        own = labels[votes == vote]
        steps.append([vote * len(own), own.sum(), len(own)])
        while len(steps) > 1 and steps[-2][1] * steps[-1][2] >= steps[-1][1] * steps[-2][2]:
            last = steps.pop()
            steps[-1] = [x + y for x, y in zip(steps[-1], last, strict=True)]
    places, hits, sizes = np.array(steps or [[0, 0, 1]], float).T
    return places / sizes, (hits + 0.05) / (sizes + 0.1)


def score_toxicity(
    spark: SparkSession, docs: DataFrame, labelled: DataFrame, max_examples: int = 12_000, max_terms: int = 2_048
) -> DataFrame:
    """``docs`` without their texts, with ``score`` from 0 to 1 and the nearest examples as ``evidence``.

    ``labelled`` has doc_id, text and toxic (0 or 1; other rows are left out), best from
    :func:`labelled_documents`. At most ``max_examples`` of its rows are used, drawn by a hash of their id, and
    at most ``max_terms`` terms; they bound what the driver and each worker hold.
    Null and empty texts, and texts without any telling term, get the share of
    toxic examples among such texts. Without labels every score is 0.05.
    """
    sample = labelled.where("toxic in (0, 1)").select("doc_id", "text", F.col("toxic").cast("int").alias("toxic"))
    sample = stored(spark, drawn(stored(spark, sample, "labelled"), F.xxhash64("doc_id"), max_examples), "examples")
    vocabulary = telling_terms(sample.repartition(max(2, spark.sparkContext.defaultParallelism)), max_terms)
    counted = stored(spark, term_counts(docs, vocabulary), "term-counts")

    # One row per term of the vocabulary reaches the driver.
    held = np.zeros(len(vocabulary))
    for term, n in document_counts(counted, len(vocabulary)).collect():
        held[term] = n
    idf = np.log((1 + counted.count()) / (1 + held)) + 1
    examples = term_counts(sample, vocabulary).select("doc_id", "toxic", "terms", "counts").collect()
    index = Neighbours(idf, [tuple(row) for row in examples])
    shipped = spark.sparkContext.broadcast(index)

    def prepare():
        own, seen = shipped.value, {}

        def compute(terms: list, counts: list) -> list[pa.Array]:
            scores, evidence = [], []
            for key in zip(map(tuple, terms), map(tuple, counts), strict=True):
                if key not in seen:
                    if len(seen) > 100_000:
                        seen.clear()
                    score, found = own.score(*key)
                    seen[key] = score, [
                        {"doc_id": own.doc_ids[at], "cosine": cosine, "toxic": int(own.labels[at])} for cosine, at in found[:3]
                    ]
                scores.append(seen[key][0])
                evidence.append(seen[key][1])
            kind = pa.list_(pa.struct([("doc_id", pa.int64()), ("cosine", pa.float64()), ("toxic", pa.int32())]))
            return [pa.array(scores, pa.float64()), pa.array(evidence, kind)]

        return compute

    example = T.StructType(
        [
            T.StructField("doc_id", T.LongType()),
            T.StructField("cosine", T.DoubleType()),
            T.StructField("toxic", T.IntegerType()),
        ]
    )
    fields = [T.StructField("score", T.DoubleType()), T.StructField("evidence", T.ArrayType(example))]
    return add_columns(counted, ["terms", "counts"], fields, prepare).drop("terms", "counts")


def labelled_documents(spark: SparkSession, docs: DataFrame, labels: DataFrame, most: int = 12_000) -> DataFrame:
    """doc_id, text and toxic of at most ``most`` labelled rows, drawn by a hash of their id.

    Of several labels for one id the largest counts. Only the labels are sorted and
    shuffled; the few that are drawn then meet the texts where these are read.
    """
    known = labels.where("toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    known = stored(spark, drawn(stored(spark, known, "labels"), F.xxhash64("doc_id"), most), "drawn-labels")
    return docs.select("doc_id", "text").join(known, "doc_id")


@own_names("text_key")
def without_toxic(spark: SparkSession, docs: DataFrame, labelled: DataFrame, least: float = 0.3) -> DataFrame:
    """``docs`` without the texts that score ``least`` or more; all other rows stay as they are."""
    key = F.md5(F.coalesce("text", F.lit("")))
    scored = score_toxicity(spark, docs.select("doc_id", "text", key.alias("text_key")), labelled)
    toxic = scored.where(F.col("score") >= least).select("text_key").distinct()
    return docs.withColumn("text_key", key).join(toxic, "text_key", "left_anti").select(*docs.columns)
