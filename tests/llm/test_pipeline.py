"""The whole corpus pipeline on small made-up documents, and steps over columns named like their own."""

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tillflow.llm.line_dedup import LineIndex, drop_repeated_lines
from tillflow.llm.near_duplicates import one_of_each
from tillflow.llm.personal_data import mask_personal_data
from tillflow.llm.toxicity import without_toxic

WORDS = "the till prints a receipt for every sale and the clerk keeps one copy of it in a drawer".split()


def prose(seed: int, length: int = 60) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, length)) + f" number {seed}."


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Made-up documents: clean and rude ones with labels, copies, a shared line, an address and odd rows."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    rude = [(i, f"{prose(i)} you horrid wretched grommits, horrid wretched lot {prose(i + 9_000)}") for i in range(300)]
    clean = [(i, f"{prose(i)}\nPrinted by the till.") for i in range(1_000, 1_600)]
    copies = [(i, prose(7_000, 200)) for i in range(2_000, 2_012)]
    others = [(3_000, f"Write to someone@example.org about it. {prose(300)}"), (3_001, None), (3_002, ""), (3_003, prose(303, 4_000))]
    rows = [(i, text, "en", "made", len(text or "")) for i, text in rude + clean + copies + others]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int").write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 0, 1) for i, _ in rude[::2]] + [(i, 1, 0) for i, _ in clean[::2]]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_pipeline_cleans_and_packs(spark, tables, vocabulary):
    texts, tokenizer = {}, Tokenizer.from_file(vocabulary("word_bpe_49k.json"))
    for row in sorted(corpus_pipeline.run(spark, tables).collect(), key=lambda row: (row.doc_id, row.start)):
        texts.setdefault(row.doc_id, []).extend(np.frombuffer(row.ids, "<u4").tolist())
    assert not texts.keys() & set(range(300))
    assert set(range(1_000, 1_600)) <= texts.keys()
    assert len(texts.keys() & set(range(2_000, 2_012))) == 1
    decoded = {doc_id: "".join(map(tokenizer.id_to_token, ids)).replace("</w>", " ") for doc_id, ids in texts.items()}
    assert sum("printed by the till" in text for text in decoded.values()) == 1
    assert "[ email ]" in decoded[3_000] and "example" not in decoded[3_000]
    assert len(texts[3_003]) > 4_000


def test_columns_named_like_a_steps_own_stay(spark, tables):
    docs, labels = (spark.read.parquet(f"{tables}/{name}.parquet") for name in ("documents", "labels"))
    names = ["text_key", "dropped_keys", "kept_keys", "spans", "base", "stays"]
    docs = docs.withColumns({name: docs["lang"] for name in names})
    known = docs.join(labels, "doc_id").select("doc_id", "text", "toxic")
    results = [
        drop_repeated_lines(docs, LineIndex.build(spark, docs, min_docs=10)),
        without_toxic(spark, docs, known),
        mask_personal_data(docs),
        one_of_each(spark, docs, words=5, percent=80),
    ]
    for result in results:
        assert result.select(*names).distinct().collect() == [("en",) * len(names)]
