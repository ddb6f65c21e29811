import os

import pytest


@pytest.fixture(scope="session")
def vocabulary():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return lambda name: os.path.join(folder, name)


@pytest.fixture(scope="session")
def docs(spark):
    """Documents made up for the tests: nulls, empty and long texts, copies, repeated ids, clashing column names."""
    prose = "The till prints a receipt for every sale,\nand the clerk keeps a copy.\n"
    texts = [
        prose,
        prose,
        None,
        "",
        " ",
        "it's I'LL '' !'s  12,345.67\n\n a  b\tc",
        "<|endoftext|> is plain text",
        "a\x1cb É́ İstanbul ΑΣ. ß 日本語 😀😀x",
        "word " * 30_000,
        "x" * 5_000,
    ]
    rows = [(i, text, "n", 1, b"k") for i, text in enumerate(texts)]
    rows += [(None, "no id", "n", 1, b"k"), (3, "again", "n", 1, b"k"), (3, "again", "n", 1, b"k")]
    schema = "doc_id long, text string, ids string, N_Tokens int, `key` binary"
    return spark.createDataFrame(rows, schema).repartition(3)
