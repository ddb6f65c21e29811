import random

import numpy as np
from test_encoding import word_lengths

from tillflow.llm import packing


def test_fullest_combination_equals_trying_all():
    from itertools import product

    for seed in range(40):
        draw = random.Random(seed)
        counts = {n: draw.randint(1, 3) for n in draw.sample(range(1, 30), 4)}
        room = draw.randint(1, 60)
        sums = [sum(n * k for n, k in zip(counts, ks)) for ks in product(*[range(c + 1) for c in counts.values()])]
        chosen = packing.fullest(counts, room)
        assert all(k <= counts[n] for n, k in chosen.items())
        assert sum(n * k for n, k in chosen.items()) == max(s for s in sums if s <= room)


def test_sequences_are_gapless_and_hold_every_token(spark, docs, vocabulary):
    path = vocabulary("word_bpe_49k.json")
    known = word_lengths(docs, path)
    rows = packing.pack(spark, docs, path, capacity=64, end_id=7).collect()
    tokens = sum(len(known[row.text]) + 1 for row in docs.collect())
    sequences = {}
    for row in rows:
        assert len(row.ids) == 4 * row.length
        sequences.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for parts in sequences.values():
        ends = 0
        for offset, length in sorted(parts):
            assert offset == ends
            ends += length
        assert ends <= 64
    assert sum(row.length for row in rows) == tokens
    assert len(sequences) == -(-tokens // 64)
    long = sorted((r for r in rows if r.doc_id == 8), key=lambda r: r.piece)
    ids = np.concatenate([np.frombuffer(r.ids, "<u4") for r in long]).tolist()
    assert ids == [*known["word " * 30_000], 7]
    assert [r.start for r in long] == [64 * r.piece for r in long]


def test_empty_table_has_no_sequences(spark, docs, vocabulary):
    assert packing.pack(spark, docs.limit(0), vocabulary("word_bpe_49k.json")).count() == 0


def test_ids_stay_in_spark_while_pieces_are_placed(spark, docs, vocabulary, capsys):
    packing.pack(spark, docs, vocabulary("word_bpe_49k.json")).explain()
    plan = capsys.readouterr().out
    assert "ArrowEvalPython" in plan and "MapInArrow" not in plan
