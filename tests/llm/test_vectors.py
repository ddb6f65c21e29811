import numpy as np
import pytest

from tillflow.llm import vector_blocks
from tillflow.llm.exact_top_k import exact_top_k, search_block
from tillflow.llm.multi_index import nearest_neighbours


@pytest.fixture(scope="module")
def vectors(spark):
    """Clustered vectors made up for the test, with a repeated one and ones that take no part."""
    draw = np.random.default_rng(0)
    made = draw.normal(size=(12, 16))[draw.integers(0, 12, 1_500)] + 0.3 * draw.normal(size=(1_500, 16))
    made[100:160] = made[100]
    rows = [(i, row.tolist(), "x") for i, row in enumerate(made)]
    none = [None, [], [float("nan")] * 16, [float("inf")] * 16, [None] * 16, [1.0], [1.0] * 17]
    rows += [(2_000 + i, row, "x") for i, row in enumerate(none)]
    return made, spark.createDataFrame(rows, "vec_id long, embedding array<double>, score string").repartition(3)


def best(made, at, k):
    scores = (made * made[at]).sum(1)
    scores[at] = -np.inf
    return np.lexsort((np.arange(len(made)), -scores))[:k].tolist(), scores


def by_query(rows):
    found = {}
    for row in sorted(rows, key=lambda row: (row.query_id, row["rank"])):
        found.setdefault(row.query_id, []).append((row.vec_id, row.score))
    return found


def test_exact_search_equals_comparing_all(spark, vectors):
    made, table = vectors
    found = by_query(exact_top_k(spark, table, every=50, k=5).collect())
    whole = np.floor(256 * made)
    assert sorted(found) == list(range(0, 1_500, 50))
    for at, own in found.items():
        ids, scores = best(whole, at, 5)
        assert own == [(i, int(scores[i])) for i in ids]


def test_approximate_search_reaches_its_recall(spark, vectors):
    made, table = vectors
    found = by_query(nearest_neighbours(spark, table, every=20, k=20).collect())
    assert sorted(found) == list(range(0, 1_500, 20))
    hits = [len({i for i, _ in own} & set(best(made, at, 20)[0])) for at, own in found.items()]
    assert np.mean(hits) >= 18
    copies = [i for i, _ in found[100] if 100 <= i < 160]
    assert len(copies) > 10
    assert copies == list(range(101, 101 + len(copies)))
    for at, own in found.items():
        assert all(score == pytest.approx(made[i] @ made[at], abs=1e-12) for i, score in own)


def test_small_and_empty_tables(spark, vectors):
    few = vectors[1].where("vec_id < 4 or vec_id > 1999")
    for search in (exact_top_k, nearest_neighbours):
        assert len(by_query(search(spark, few, every=4, k=5).collect())[0]) == 3
        assert search(spark, few.limit(0), every=4, k=5).count() == 0


def test_large_whole_numbers_stay_exact():
    rows = np.array([[2.0**30, 1.0], [2.0**30, 2.0], [0.0, 5.0]])
    _, ids, scores = search_block(rows[:1], np.array([9]), rows, np.arange(3), 2)
    assert (ids.tolist(), scores.tolist()) == ([1, 0], [2**60 + 2, 2**60 + 1])


def test_queries_are_not_broadcast_to_the_blocks(spark, vectors, monkeypatch):
    """Queries are copied to every block, so together they can be far larger than they look to the planner."""
    monkeypatch.setattr(vector_blocks, "VECTOR_ROWS", 100)
    made, table = vectors
    found = exact_top_k(spark, table, every=50, k=5)
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
    assert {at: [i for i, _ in own] for at, own in by_query(found.collect()).items()} == {
        at: best(np.floor(256 * made), at, 5)[0] for at in range(0, 1_500, 50)
    }
