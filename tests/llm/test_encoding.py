import tiktoken
from tokenizers import Tokenizer

from tillflow.llm import byte_bpe, lengths
from tillflow.llm.encoding import SPLIT_PATTERN, PieceIds, piece_ids, read_ranks, read_tokenizer


def word_lengths(docs, path):
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return {row.text: tokenizer.encode(row.text or "", add_special_tokens=False).ids for row in docs.collect()}


def test_byte_ids_equal_the_tiktoken_library(docs, vocabulary):
    path = vocabulary("byte_bpe_multi_50k.tiktoken")
    library = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(path), special_tokens={})
    rows = byte_bpe.decode(byte_bpe.encode(docs, path), path).collect()
    assert len(rows) == docs.count()
    for row in rows:
        text = row.text or ""
        assert row.ids == library.encode_ordinary(text)
        assert bytes(row.decoded) == text.encode()
        assert row.offsets == library.decode_with_offsets(row.ids)[1]
    at_once = byte_bpe.encode(docs, path, decoded=True)
    assert sorted(map(repr, at_once.collect())) == sorted(map(repr, rows))


def test_known_pieces_are_forgotten_without_harm(vocabulary):
    known = piece_ids(read_tokenizer(vocabulary("word_bpe_49k.json")))
    texts = [f"word{i % 7} again {i} The the" for i in range(60)]
    expected = [known.tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    known.limit = 8
    assert [known.ids(text).tolist() for text in texts] == expected


def test_a_word_is_learnt_once_whatever_marks_follow(vocabulary):
    known = PieceIds(piece_ids(read_tokenizer(vocabulary("word_bpe_49k.json"))).tokenizer, words=True)
    for text in ("stone, stone. stone$$ élan!?", "stone's\x1cstone W\u030a,\xa0stone\u0301. <|endoftext|>", ""):
        assert known.ids(text).tolist() == known.tokenizer.encode(text, add_special_tokens=False).ids
        if "$$" in text:
            assert set(known.known) == {"stone", "élan", ",", ".", "$$", "!?"}


def test_split_characters_are_joined_again():
    data = "a😀é".encode()
    parts = [data[:3], data[3:6], data[6:]]
    assert "".join(byte_bpe.decode_text(parts)) == "a😀é"
    assert byte_bpe.decode_text([data[:3]]) == ["a�"]


def test_histogram_answers_every_limit(docs, vocabulary):
    path = vocabulary("word_bpe_49k.json")
    known = word_lengths(docs, path)
    sizes = [len(known[row.text]) for row in docs.collect()]
    histogram = lengths.length_histogram(lengths.token_counts(docs, path))
    rows = histogram.collect()
    assert [row.n_tokens for row in sorted(rows)] == sorted(set(sizes))
    for row in rows:
        assert row.n_docs == sizes.count(row.n_tokens)
        assert row.docs_over == sum(n > row.n_tokens for n in sizes)
        assert row.tokens_kept == sum(min(n, row.n_tokens) for n in sizes)
        assert row.tokens_cut == sum(max(0, n - row.n_tokens) for n in sizes)
    for limit in (0, 7, 1_000, 10**6):
        row = lengths.at_limit(histogram, limit).first()
        assert (row.tokens_kept, row.docs_over) == (sum(min(n, limit) for n in sizes), sum(n > limit for n in sizes))
    assert lengths.length_histogram(lengths.token_counts(docs.limit(0), path)).count() == 0
