import random

import numpy as np
from pyspark.sql import functions as F

from tillflow.llm import toxicity


def made_up(n, seed=0):
    """Invented prose; every fifth text is marked toxic and holds an invented slur with a varying ending."""
    draw = random.Random(seed)
    rows = []
    for i in range(n):
        words = ["".join(draw.choice("abcdefgh") for _ in range(5)) for _ in range(draw.randint(5, 80))]
        if i % 5 == 0:
            words.insert(draw.randrange(len(words)), "zorg" + draw.choice(["", "el", "ling", "s", "!"]))
            words.insert(draw.randrange(len(words)), draw.choice(["Blarf,", "blarf", "quux"]))
        rows.append((i, " ".join(words), int(i % 5 == 0)))
    return rows


def test_unseen_texts_are_told_apart(spark):
    table = spark.createDataFrame(made_up(900), "doc_id long, text string, toxic int")
    odd = [(1_000, None, 0), (1_001, "", 0), (1_002, "zorgomat blarf " + "word " * 50_000, 1), (None, "fine", 0)]
    docs = table.where("doc_id >= 600").union(spark.createDataFrame(odd, table.schema))
    rows = toxicity.score_toxicity(spark, docs, table.where("doc_id < 600")).collect()
    assert len(rows) == docs.count()
    for row in rows:
        assert 0 <= row.score <= 1
        assert (row.score >= 0.3) == bool(row.toxic), row
        assert all(found.cosine <= 1 + 1e-9 for found in row.evidence)
    kept = toxicity.without_toxic(spark, docs, table.where("doc_id < 600"))
    assert kept.columns == docs.columns
    assert kept.agg(F.sum("toxic"), F.count("*")).first() == (0, sum(not row.toxic for row in rows))


def test_nearest_examples_equal_comparing_all():
    draw = np.random.default_rng(0)
    rows = []
    for i in range(500):
        terms = sorted(draw.choice(40, draw.integers(1, 6), replace=False).tolist())
        rows.append((i, int(draw.integers(2)), terms, draw.integers(1, 5, len(terms)).tolist()))
    index = toxicity.Neighbours(draw.random(40) + 1, rows)
    held = sorted((tuple(terms), tuple(counts)) for _, _, terms, counts in rows)
    dense = np.zeros((len(held), 40))
    for at, (terms, counts) in enumerate(held):
        dense[at, list(terms)] = index.vector(terms, counts)
    for at in range(0, 500, 7):
        cosines = np.round(dense @ dense[at], 12)
        best = np.lexsort((np.arange(500), -cosines))[: toxicity.NEIGHBOURS]
        assert [i for _, i in index.nearest(*held[at])] == [i for i in best if cosines[i] > 0]


def test_no_labels_and_no_documents(spark):
    table = spark.createDataFrame(made_up(10), "doc_id long, text string, toxic int")
    assert {row.score for row in toxicity.score_toxicity(spark, table, table.limit(0)).collect()} == {0.05}
    assert toxicity.score_toxicity(spark, table.limit(0), table).count() == 0
