from collections import Counter

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from tillflow.llm import line_dedup
from tillflow.llm.line_dedup import BLANKS, CuckooFilter, LineIndex, drop_repeated_lines


def line_key(line):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(BLANKS))


def expected(texts, held, least):
    refs = Counter(key for text in held for key in {line_key(x) for x in (text or "").split("\n")})
    kept = []
    for text in texts:
        lines = (text or "").split("\n")
        left = [x for x in lines if not line_key(x) or refs[line_key(x)] < least]
        kept.append((len(lines), len(lines) - len(left), "\n".join(left)))
    return sorted(kept)


def found(df):
    return sorted((row.n_lines, row.n_dropped, row.text) for row in df.collect())


def made_up(n, start=0):
    """Rows whose lines are shared by every 2nd, 3rd, ... document, in varying case and spacing."""
    return [
        (i, "\n".join([f" Every {k} \t" if i % 2 else f"every {k}" for k in range(1, 9) if i % k == 0] + [f"own {i}", ""]))
        for i in range(start, start + n)
    ]


def test_filter_holds_what_it_was_given_and_forgets_what_was_deleted():
    keys = np.random.default_rng(1).integers(0, 2**64, 20_000, dtype=np.uint64)
    own = CuckooFilter.of(keys[:10_000])
    assert own.contains(keys[:10_000]).all()
    assert own.contains(keys[10_000:]).mean() < 0.002
    own.delete(keys[:5_000])
    assert own.contains(keys[5_000:10_000]).all()
    assert own.contains(keys[:5_000]).mean() < 0.002


def test_lines_in_enough_documents_go_and_deleting_documents_brings_them_back(spark, docs):
    schema = "doc_id long, text string"
    rows, more = made_up(40), made_up(40, 40)
    first, second = spark.createDataFrame(rows, schema), spark.createDataFrame(more, schema)
    index = LineIndex.build(spark, first, min_docs=10)
    texts = [text for _, text in rows]
    assert found(drop_repeated_lines(first, index)) == expected(texts, texts, 10)
    both = index.insert(second)
    grown = expected(texts, texts + [text for _, text in more], 10)
    assert found(drop_repeated_lines(first, both)) == grown != expected(texts, texts, 10)
    back = both.delete(second)
    assert found(drop_repeated_lines(first, back)) == expected(texts, texts, 10)
    assert back.table.agg(F.sum("refs")).first() == index.table.agg(F.sum("refs")).first()


def test_odd_rows(spark, docs):
    texts = [row.text for row in docs.collect()]
    index = LineIndex.build(spark, docs, min_docs=2)
    dropped = drop_repeated_lines(docs, index)
    assert found(dropped) == expected(texts, texts, 2)
    assert {"key", "ids"} <= set(dropped.columns)
    assert drop_repeated_lines(docs.limit(0), LineIndex.build(spark, docs.limit(0))).count() == 0


def test_one_full_copy_of_a_repeated_text_stays(spark):
    copy, near = "one\ntwo\n\nthree", "four\nfive"
    rows = [(i, copy) for i in range(5, 30)] + [(i, f"{near}\nown {i}") for i in range(40, 60)]
    rows += [(None, copy), (None, "no id"), *[(None, "only without id")] * 12, (5, "TWO \nother")]
    docs = spark.createDataFrame([(*row, 0) for row in rows], "doc_id long, text string, n_chars int").repartition(3)
    left = [(row.doc_id, row.text) for row in corpus_pipeline.line_dedup(spark, docs, "").collect()]
    assert all(len(text) for _, text in left)
    lines = Counter(line_key(line) for _, text in set(left) for line in text.split("\n") if line)
    assert set(lines.values()) == {1}
    assert set(lines) == {line_key(line) for _, text in rows for line in text.split("\n") if line}
    assert (40, f"{near}\nown 40") in left and (41, "own 41") in left
    assert {doc_id for doc_id, text in left if "one" in text.split("\n")} == {5}


def test_keys_are_looked_up_in_bounded_groups(spark, monkeypatch):
    texts = [text for _, text in made_up(2_000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    index, numbers = LineIndex.build(spark, docs, min_docs=10), line_dedup._numbers

    def bounded(keys):
        assert len(keys) < 200
        return numbers(keys)

    monkeypatch.setattr(line_dedup, "SHARD_KEYS", 100)
    monkeypatch.setattr(line_dedup, "_numbers", bounded)
    assert found(drop_repeated_lines(docs, index)) == expected(texts, texts, 10)
