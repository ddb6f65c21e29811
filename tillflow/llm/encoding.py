"""Encode whole texts to token ids, each distinct piece of text once per worker.

A text is cut only where the tokenizer itself always cuts, so looking pieces up
gives exactly the ids that encoding the whole text gives. The driver reads the
vocabulary file and ships it, so executors need no access to its path.
"""

from __future__ import annotations

import base64
import json
import re
from array import array
from collections.abc import Callable
from functools import lru_cache

import numpy as np
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

# The split pattern published with the byte-level rank files.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Python counts \x1c-\x1f as white space, Unicode does not.
_SOLID, _BLANK = r"[\S\x1c-\x1f]", r"[^\S\x1c-\x1f]"
# Letters whose case and composition are the same in every Unicode library.
_LETTERS = "[A-Za-zÀ-ÖØ-öø-ÿ]"
_WORD = rf"{_LETTERS}++(?=[.,;:!?\s]|\Z)"
# Every tokenizer here ends a token where letters meet a mark or white space.
_BYTE_PIECES = re.compile(rf" ?{_WORD}| ?{_SOLID}+|{_BLANK}+(?!{_SOLID})|{_BLANK}+").findall
_SOLID_RUNS = re.compile(rf"{_SOLID}+").findall
_PLAIN = re.compile(rf" ?{_LETTERS}+|[.,;:!?]+").fullmatch
# An apostrophe can begin a token that goes on with letters.
_MARKED = re.compile(rf"({_LETTERS}+)([!-&(-/:-@\[-`{{-~]+)").fullmatch


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(spare)) for b in range(256)]


class Known(dict):
    """A dictionary that asks for what it lacks."""

    def __init__(self, learn: Callable[[str], bytes]):
        super().__init__()
        self.learn = learn

    def __missing__(self, piece: str) -> bytes:
        return self.learn(piece)


def _word_pieces(text: str) -> list[str]:
    """The runs of a text between white space."""
    return _SOLID_RUNS(text) if any(map(text.__contains__, "\x1c\x1d\x1e\x1f")) else text.split()


class PieceIds:
    """Ids of text pieces; memory stays under ``limit`` pieces and one text's own.

    Pieces are held in two halves. When the newer is full it becomes the older, and
    pieces that turn up again move over, so frequent ones stay known. The ids of a
    piece are held as bytes, so those of a text are joined without a look at each.
    """

    def __init__(self, tokenizer: Tokenizer, words: bool, limit: int = 700_000):
        self.tokenizer, self.words, self.limit = tokenizer, words, limit
        self.pieces = _word_pieces if words else _BYTE_PIECES
        self.characters = dict(enumerate(byte_characters()))
        self.known, self.older = Known(self._learn), {}

    def _learn(self, piece: str) -> bytes:
        # In both cases the first test is the common case of the second.
        plain = piece.isascii() and piece.isalpha()
        if self.words and not plain:
            # A word and the marks after it are known apart, which saves keeping every such pair.
            word = piece[:-1]
            if word.isascii() and word.isalpha() and piece[-1] in ".,;:!?":
                return self.known[word] + self.known[piece[-1]]
            if marked := _MARKED(piece):
                return self.known[marked[1]] + self.known[marked[2]]
        if (ids := self.older.get(piece)) is None:
            if plain or _PLAIN(piece):
                letters = (piece.lower() if self.words else piece).encode().decode("latin-1")
                found = [t.id for t in self.tokenizer.model.tokenize(letters.translate(self.characters))]
            else:
                found = self.tokenizer.encode(piece, add_special_tokens=False).ids
            ids = array("i", found).tobytes()
        self.known[piece] = ids
        return ids

    def ids(self, text: str) -> np.ndarray:
        """The ids of one whole text, int32."""
        if len(self.known) > self.limit // 2:
            self.known, self.older = Known(self._learn), self.known
        return np.frombuffer(b"".join(map(self.known.__getitem__, self.pieces(text))), np.int32)


def read_tokenizer(path: str) -> str:
    """A tokenizers file as text, to ship to the workers."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def read_ranks(path: str) -> dict[bytes, int]:
    """The byte strings of a rank file with their ids."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


def tokenizer_of_ranks(ranks: dict[bytes, int]) -> str:
    """A byte-level tokenizer, as text, that merges in the order of the ranks.

    Ranks merge any two neighbours whose joined bytes are a token, so every way
    to cut a token into two known tokens becomes a merge at that token's rank.
    """
    characters = byte_characters()
    text = {token: "".join(characters[b] for b in token) for token in ranks}
    merges = [
        (text[token[:cut]], text[token[cut:]])
        for token in sorted(ranks, key=ranks.get)
        for cut in range(1, len(token))
        if token[:cut] in ranks and token[cut:] in ranks
    ]
    vocabulary = {text[token]: rank for token, rank in ranks.items()}
    tokenizer = Tokenizer(models.BPE(vocab=vocabulary, merges=merges, ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
        [
            pre_tokenizers.Split(Regex(SPLIT_PATTERN), behavior="isolated"),
            pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
        ]
    )
    return tokenizer.to_str()


@lru_cache(maxsize=2)
def piece_ids(tokenizer: str) -> PieceIds:
    """This worker's encoder for a tokenizer given as text.

    Strings of special tokens in a text are ordinary text.
    """
    loaded = Tokenizer.from_str(tokenizer)
    loaded.encode_special_tokens = True
    normalizer = json.loads(tokenizer)["normalizer"]
    return PieceIds(loaded, words=normalizer is not None)
