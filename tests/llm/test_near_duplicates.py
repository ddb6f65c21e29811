import random
import tracemalloc
from collections import Counter

from pyspark.sql import functions as F

from tillflow.llm import near_duplicates
from tillflow.llm.components import components
from tillflow.llm.near_duplicates import ShingleSets, one_of_each


def shingles(text, words):
    own = (text or "").encode().lower().split()
    return {tuple(own[i : i + words]) for i in range(max(1, len(own) - words + 1))} if own else set()


def expected(rows, words):
    """Smallest id that each row reaches, by comparing all pairs."""
    sets = [shingles(text, words) for _, text in rows]
    root = list(range(len(rows)))

    def top(i):
        return i if root[i] == i else top(root[i])

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                root[top(i)] = top(j)
    least = {}
    for i, (doc_id, _) in enumerate(rows):
        least[top(i)] = min(least.get(top(i), doc_id), doc_id)
    return sorted((doc_id, len(sets[i]), least[top(i)]) for i, (doc_id, _) in enumerate(rows))


def made_up(seed):
    """Copies with a few words changed, in chains and in one large group, among common words."""
    draw = random.Random(seed)
    rare, common = [f"w{i}" for i in range(3_000)], ["the", "of", "and"]
    texts = [None, "", " \n", "one", "ONE", "one two", "  x"]
    for group in range(25):
        words = [draw.choice(rare if draw.random() < 0.6 else common) for _ in range(draw.choice([3, 12, 60, 200]))]
        for _ in range(80 if group == 0 else draw.randint(1, 5)):
            texts.append(" ".join(words))
            for _ in range(draw.randint(0, max(1, len(words) // 25))):
                words[draw.randrange(len(words))] = draw.choice(rare)
    draw.shuffle(texts)
    return list(enumerate(texts))


def test_groups_equal_comparing_all_pairs(spark):
    for words in (2, 5):
        rows = made_up(words)
        docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
        found = near_duplicates.near_duplicates(spark, docs, words=words)
        own = sorted((row.doc_id, row.n_shingles, row.component_id) for row in found.collect())
        assert own == expected(rows, words)
        kept = {row.doc_id for row in one_of_each(spark, docs, words=words).collect()}
        assert kept == {doc_id for doc_id, _, least in own if doc_id == least}


def test_groups_do_not_depend_on_list_and_block_sizes(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "LONG", 8)
    monkeypatch.setattr(near_duplicates, "BLOCK", 16)
    rows = made_up(7)
    found = near_duplicates.near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), words=2)
    assert sorted((row.doc_id, row.n_shingles, row.component_id) for row in found.collect()) == expected(rows, 2)


def test_odd_rows_stay_once(spark, docs):
    kept = one_of_each(spark, docs)
    assert kept.columns == docs.columns
    counts = Counter((row.doc_id, row.text) for row in kept.collect())
    assert set(counts.values()) == {1}
    assert {(2, None), (3, ""), (4, " ")} <= set(counts)
    assert one_of_each(spark, docs.limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    edges = [(i, i + 1) for i in range(60)] + [(100, 101), (7, 7)]
    rows = components(spark, spark.createDataFrame(edges, "a long, b long")).collect()
    assert {row.node: row.root for row in rows} == {**dict.fromkeys(range(61), 0), 100: 100, 101: 100}


def test_short_texts_are_one_shingle():
    assert len(ShingleSets(5).of("a b")) == 1
    assert len(ShingleSets(2).of("a b a b")) == 2
    assert len(ShingleSets(2).of(None)) == 0


def test_short_texts_that_are_just_similar_enough_are_linked(spark):
    """Pairs of 64 and 53 words with 52 in common: four fifths of their union."""
    rows = []
    for i in range(0, 60, 2):
        words = [f"w{i}x{j}" for j in range(65)]
        rows += [(i, " ".join(words[:64])), (i + 1, " ".join(words[12:]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = near_duplicates.near_duplicates(spark, docs, words=1)
    assert sorted((row.doc_id, row.n_shingles, row.component_id) for row in found.collect()) == expected(rows, 1)
    nodes = near_duplicates.signatures(docs, 1).withColumnRenamed("doc_id", "node")
    pairs = spark.range(0, 60, 2).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert near_duplicates.likely_pairs(pairs, nodes, 80).count() == 30


def test_words_of_earlier_texts_take_no_memory():
    sets = ShingleSets(5)
    tracemalloc.start()
    try:
        for text in range(20):
            sets.of(" ".join(f"w{text}-{i}" for i in range(5_000)))
        held, _ = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert held < 1_000_000
