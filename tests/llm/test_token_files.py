import numpy as np
import pytest
from test_encoding import word_lengths

from tillflow.llm import token_files
from tillflow.llm.token_files import WaveletMatrix


@pytest.mark.parametrize("n,most", [(0, 5), (1, 1), (513, 2), (5_000, 300), (3_000, 70_000)])
def test_wavelet_matrix_answers_like_the_plain_list(n, most):
    ids = np.random.default_rng(n).integers(0, most, n)
    matrix = WaveletMatrix.from_bytes(WaveletMatrix.build(ids).to_bytes())
    assert matrix.tokens().tolist() == ids.tolist()
    for at in range(0, n, 97):
        assert matrix.token(at) == ids[at]
        same = np.flatnonzero(ids == ids[at])
        assert matrix.count(int(ids[at])) == len(same)
        assert matrix.count(int(ids[at]), at) == (same < at).sum()
        assert matrix.find(int(ids[at]), len(same) - 1) == same[-1]
    assert matrix.count(1 << 20) == 0
    with pytest.raises(IndexError):
        matrix.find(1 << 20, 0)


def test_files_give_back_the_corpus_in_document_order(spark, docs, vocabulary):
    path = vocabulary("word_bpe_49k.json")
    known = word_lengths(docs, path)
    files = token_files.write_files(spark, docs, path, end_id=1, shard_tokens=100)
    rows = sorted(token_files.read_documents(files).collect(), key=lambda row: row.start)
    ids = [row.doc_id for row in rows]
    assert ids == sorted(ids, key=lambda i: -1 if i is None else i)
    ends = 0
    for row in rows:
        assert row.start == ends
        ends += row.n_tokens
    found = sorted(np.frombuffer(row.ids, "<u4").tolist() for row in rows)
    assert found == sorted([*known[row.text], 1] for row in docs.collect())
    assert token_files.read_documents(token_files.write_files(spark, docs.limit(0), path)).count() == 0


def test_reading_does_not_shuffle_the_content_of_files(spark, docs, vocabulary, capsys):
    files = token_files.write_files(spark, docs, vocabulary("word_bpe_49k.json"), shard_tokens=100)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        token_files.read_documents(files).explain()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
