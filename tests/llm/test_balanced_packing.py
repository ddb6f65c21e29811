import random

import numpy as np
from test_encoding import word_lengths

from tillflow.llm.balanced_packing import pack_balanced, plan_balanced


def dealt_singly(lengths: list[int], capacity: int, width: int) -> list[int]:
    """The costs of all sequences when documents are dealt one after the other."""
    rest = sum(lengths) % capacity
    room = [capacity] * (sum(lengths) // capacity) + [1 << b for b in range(20) if rest >> b & 1]
    cost, waiting = [0] * len(room), sorted(lengths)
    while waiting:
        length = waiting.pop()
        fits = [i for i, r in enumerate(room) if r >= length] or [i for i, r in enumerate(room) if r]
        chosen = min(fits, key=lambda i: (cost[i], room[i]))
        size = min(length, room[chosen])
        room[chosen] -= size
        cost[chosen] += size * (6 * width + size)
        if size < length:
            waiting = sorted([*waiting, length - size])
    return sorted(cost)


def test_plan_is_as_balanced_as_dealing_documents_singly():
    for seed in range(30):
        draw = random.Random(seed)
        lengths = [min(64, int(draw.lognormvariate(2.5, 1)) + 1) for _ in range(200)]
        counts = {n: lengths.count(n) for n in set(lengths)}
        cost = {}
        for length, cuts in plan_balanced(counts, 64, 7).items():
            for rank in range(counts[length]):
                done = 0
                for table in cuts:
                    if done == length:
                        break
                    first, sequence, _, size = table[np.searchsorted(table[:, 0], rank, "right") - 1].tolist()
                    cost[sequence + rank - first] = cost.get(sequence + rank - first, 0) + size * (42 + size)
                    done += size
                assert done == length
        plain = dealt_singly(lengths, 64, 7)
        assert len(cost) == len(plain)
        assert max(cost.values()) <= 1.1 * max(plain)


def test_sequences_are_full_and_hold_every_token_once(spark, docs, vocabulary):
    path = vocabulary("word_bpe_49k.json")
    known = word_lengths(docs, path)
    rows = pack_balanced(spark, docs, path, capacity=64, end_id=7).collect()
    sequences, texts = {}, {}
    for row in rows:
        assert len(row.ids) == 4 * row.length
        sequences.setdefault(row.sequence_id, []).append((row.offset, row.length))
        texts.setdefault(row.doc_id, []).append((row.start, row.ids, row.doc_tokens))
    ends = []
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        ends.append(end)
    assert all(end == 64 or end & (end - 1) == 0 and end < 64 for end in ends)
    assert sum(end < 64 for end in ends) <= 6
    assert sum(ends) == sum(len(known[row.text]) + 1 for row in docs.collect())
    for row in docs.where("doc_id is not null and doc_id <> 3").collect():
        pieces = sorted(texts[row.doc_id])
        ids = np.frombuffer(b"".join(ids for _, ids, _ in pieces), "<u4").tolist()
        assert ids == [*known[row.text], 7]
        assert {total for *_, total in pieces} == {len(ids)}
        assert [start for start, *_ in pieces] == np.cumsum([0, *[len(i) // 4 for _, i, _ in pieces[:-1]]]).tolist()


def test_empty_table_has_no_sequences(spark, docs, vocabulary):
    assert pack_balanced(spark, docs.limit(0), vocabulary("word_bpe_49k.json")).count() == 0
