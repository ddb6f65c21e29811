import random
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tillflow.llm import personal_data
from tillflow.llm.personal_data import KINDS, base_spans

PATTERNS = (
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    r"[0-9]([\x20-]?[0-9])+",
    r"\+[0-9][\x20().0-9-]+[0-9]",
)


def luhn(digits):
    return sum(int(d) if i % 2 == 0 else int("0516273849".index(d)) for i, d in enumerate(digits[::-1])) % 10 == 0


def plain_spans(text):
    checks = (
        lambda value, digits: True,
        lambda value, digits: all(int(part) <= 255 for part in value.split(".")),
        lambda value, digits: 14 <= len(digits) <= 19 and luhn(digits),
        lambda value, digits: 10 <= len(digits) <= 15,
    )
    return sorted(
        (m.start(), kind, m.end())
        for kind, pattern in enumerate(PATTERNS)
        for m in re.finditer(pattern, text)
        if checks[kind](m[0], re.sub("[^0-9]", "", m[0]))
    )


@given(st.text(alphabet="a1@.-+ (4_é\n", max_size=60))
def test_spans_equal_the_plain_patterns(text):
    assert base_spans(text) == plain_spans(text)


def made_up(n, seed=0):
    """Invented prose with invented addresses and numbers; none belongs to anyone."""
    draw = random.Random(seed)
    digits = lambda k: "".join(draw.choice("0123456789") for _ in range(k))
    texts = []
    for i in range(n):
        words = ["".join(draw.choice("aeinorst") for _ in range(draw.randint(2, 9))) for _ in range(60)]
        card = next(value for value in iter(lambda: digits(16), None) if luhn(value))
        email, ip = f"{words[0]}.{digits(2)}@mail.example.com", ".".join(str(draw.randrange(256)) for _ in range(4))
        words[30] = [email, ip, card, f"+1 ({digits(3)}) {digits(3)}-{digits(4)}", "word"][i % 5]
        texts.append(" ".join(words))
    return texts


@pytest.fixture(scope="module")
def tagger():
    return personal_data.train_tagger(made_up(500), steps=300)


def test_tagger_finds_held_out_spans(tagger):
    texts = made_up(200, seed=1)
    hits = [(tags[a:b] == kind + 1).mean() > 0.8 for text, tags in zip(texts, tagger.tag(texts)) for a, kind, b in base_spans(text)]
    assert np.mean(hits) > 0.9
    clean = texts[4::5]
    assert sum(bool(tags.any()) for tags in tagger.tag(clean)) <= 2


def test_tags_depend_on_the_text_alone(tagger):
    texts = ["", *made_up(5, seed=2), " ".join(made_up(40, seed=3))]
    alone = [tagger.tag([text])[0] for text in texts]
    for together, own in zip(tagger.tag(texts), alone):
        assert (together == own).all()


def test_spans_are_added_and_masked(spark, docs):
    texts = made_up(60)
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in personal_data.find_personal_data(table).collect():
        own = [(span.start, KINDS.index(span.kind), span.end) for span in row.base]
        assert own == plain_spans(row.text)
        assert set(row.base) <= set(row.spans)
    for row in personal_data.mask_personal_data(table).collect():
        assert plain_spans(row.text) == []
        assert ("[" in row.text) == (row.doc_id % 5 < 4)
    masked = personal_data.mask_personal_data(docs)
    assert (masked.columns, masked.count()) == (docs.columns, docs.count())
    assert personal_data.find_personal_data(docs.limit(0)).count() == 0


def test_nothing_is_added_where_no_text_holds_personal_data(spark):
    draw, words = random.Random(0), "the clerk sold at till dot 12 @ 4711 order - 3 x 2027-01-09 18:30 item #4 ---- B2 {id:1}".split()
    texts = [" ".join(draw.choice(words) for _ in range(30)) for _ in range(600)]
    texts = [text for text in texts if not base_spans(text)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [row for row in personal_data.find_personal_data(table).collect() if row.spans] == []


def test_rare_kinds_are_learnt(spark, monkeypatch):
    texts = made_up(500)
    table = spark.createDataFrame([(text,) for text in texts[:4] + texts[4::5]], "text string")
    learnt = []
    monkeypatch.setattr(personal_data, "train_tagger", learnt.extend)
    personal_data.find_personal_data(table, max_texts=3)
    assert {kind for text in learnt for _, kind, _ in base_spans(text)} == set(range(len(KINDS)))
    assert len(learnt) <= 7
