"""Tokenizers read from vocabulary files, and the bytes of their tokens."""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache

import sentencepiece
import tiktoken
import tokenizers

#: How byte-level tokenizers cut a text before they merge bytes.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
BYTE_LEVEL = "byte_bpe_50k.json"
PIECES = "piece_bpe_32k.model"
#: tiktoken gives up on longer runs of blanks.
LONG_BLANKS = re.compile(r"\s{10000}")


def vocabulary_path(folder: str | None, name: str) -> str:
    """Where a vocabulary file lies on this machine; without a folder, ``TOKENIZER_DIR`` names it."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary: its own if visible, else one from 256 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [byte for byte in range(256) if byte not in visible]
    return {chr(byte): byte for byte in visible} | {chr(256 + k): byte for k, byte in enumerate(hidden)}


class ByteTokenizer:
    """A byte-level BPE tokenizer in the ``tokenizers`` format.

    ``tiktoken`` encodes with the same vocabulary and gives the same ids in a
    quarter of the time, provided that merges are ranked by id. Other
    vocabularies, and texts that it can't take, go through ``tokenizers``.
    With ``plain``, the strings of special tokens are ordinary text.
    """

    def __init__(self, path: str, plain: bool = False) -> None:
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        letters = _byte_letters()
        vocabulary, merges = spec["model"]["vocab"], spec["model"]["merges"]
        special = {token["content"]: token["id"] for token in spec["added_tokens"]}
        ranks = {bytes(letters[letter] for letter in token): number
                 for token, number in vocabulary.items() if token not in special}
        self.token_bytes = [b""] * (max([*vocabulary.values(), *special.values()]) + 1)
        for token, number in [*ranks.items(), *((text.encode(), number) for text, number in special.items())]:
            self.token_bytes[number] = token
        merged = [vocabulary["".join(merge if isinstance(merge, list) else merge.split(" "))] for merge in merges]
        cut = spec["pre_tokenizer"]
        usual = cut["type"] == "ByteLevel" and cut["use_regex"] and not cut["add_prefix_space"] and spec["normalizer"] is None
        self.fast = None
        if usual and merged == sorted(merged):
            self.fast = tiktoken.Encoding("byte-level", pat_str=WORDS, mergeable_ranks=ranks, special_tokens=special)
        self.exact = tokenizers.Tokenizer.from_file(path)
        self.exact.encode_special_tokens = plain
        self.plain = plain

    def encode(self, text: str) -> list[int]:
        if self.fast is None or LONG_BLANKS.search(text):
            return self.exact.encode(text, add_special_tokens=False).ids
        return self.fast.encode_ordinary(text) if self.plain else self.fast.encode(text, allowed_special="all")


class PieceTokenizer:
    """A sentencepiece tokenizer. It puts a space before each text."""

    def __init__(self, path: str) -> None:
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = [self.model.id_to_piece(number) for number in range(self.model.get_piece_size())]
        self.token_bytes = [bytes([int(piece[3:5], 16)]) if self.model.is_byte(number)
                            else piece.replace("▁", " ").encode() for number, piece in enumerate(pieces)]

    def encode_all(self, texts: list[str]) -> list[list[int]]:
        return self.model.encode(texts, num_threads=1)


@lru_cache(maxsize=4)
def byte_tokenizer(path: str, plain: bool = False) -> ByteTokenizer:
    return ByteTokenizer(path, plain)


@lru_cache(maxsize=4)
def piece_tokenizer(path: str) -> PieceTokenizer:
    return PieceTokenizer(path)
