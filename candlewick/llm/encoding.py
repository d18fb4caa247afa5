"""Byte-pair encoding of whole texts by dynamic programming over prefixes, and decoding."""

from __future__ import annotations

import json
import os
import re
import string
from codecs import charmap_decode
from collections.abc import Callable, Iterator
from functools import lru_cache
from struct import pack

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from candlewick.llm.texts import lists, text_runs

#: Distinct words whose ids a worker remembers; as many again stay until these are full.
REMEMBERED = 500_000

_PUNCTUATION = string.punctuation.encode()


def _byte_signs() -> str:
    """The character that stands for each byte: itself if it prints, else one from 256 on."""
    printing = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [x for x in range(256) if x not in printing]
    return "".join(chr(x if x in printing else 256 + others.index(x)) for x in range(256))


_BYTE_SIGNS = _byte_signs()


def latin_piece(word: str) -> str | None:
    """How the tokenizer spells a word of Latin letters, which is one piece; None for other words."""
    small = word.lower()
    if small.isalpha() and max(small) < "\u0250":
        return charmap_decode(small.encode(), "strict", _BYTE_SIGNS)[0]
    return None


def tokenizer_path(folder: str | None = None) -> str:
    """The file of the lower-case word tokenizer in ``folder``, by default ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class Words(dict):
    """Ids of words as little-endian unsigned 32-bit integers, encoded when first asked for.

    No token spans white space, so texts can be encoded word by word. The tokenizer
    lower-cases text and parts letters from the punctuation behind them, so "Word", "word"
    and "word," are encoded as one.
    """

    def __init__(self, encode: Callable[[str], list[int]]):
        self.encode = encode
        self.older: dict[bytes, bytes] = {}

    def __missing__(self, word: bytes) -> bytes:
        ids = self.older.get(word)
        if ids is None:
            small = word.lower() if word.isalpha() else word
            letters = word.rstrip(_PUNCTUATION)
            if small != word:
                ids = self[small]
            elif len(letters) < len(word) and letters.decode().lower().isalpha():
                ids = self[letters] + self[word[len(letters) :]]
            else:
                found = self.encode(word.decode())
                ids = pack(f"<{len(found)}I", *found)
        self[word] = ids
        return ids

    def text(self, text: bytes) -> bytes:
        """The ids of a whole text."""
        if len(self) > REMEMBERED:
            self.older = dict(self)
            self.clear()
        return b"".join(map(self.__getitem__, text.split()))


class PrefixEncoder:
    """Encodes a word by storing the last token of each of its prefixes.

    Of all tokens that end a prefix, exactly one can follow the last token of what stands
    before it: the pair on its own must encode to itself. Following the last tokens back
    from the end gives the word's encoding.
    """

    def __init__(self, path: str):
        tokenizer = Tokenizer.from_file(path)
        self.normalizer, self.splitter = tokenizer.normalizer, tokenizer.pre_tokenizer
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        model = content["model"]
        self.suffix = model["end_of_word_suffix"] or ""
        self.vocabulary = model["vocab"]
        self.ranks = {tuple(pair): rank for rank, pair in enumerate(model["merges"])}
        self.halves = {"".join(pair): pair for pair in self.ranks}
        self.special = {x["content"]: x["id"] for x in content["added_tokens"]}
        names = sorted(map(re.escape, self.special), key=len, reverse=True)
        self.special_pattern = re.compile(f"({'|'.join(names)})") if names else None
        # A zero stands for the end of the word, so that its tokens only match there.
        self.automaton = ahocorasick.Automaton()
        for token in self.vocabulary:
            if token not in self.special:
                ends = self.suffix and token.endswith(self.suffix)
                plain = token.removesuffix(self.suffix) + "\0" if ends else token
                self.automaton.add_word(plain, (len(plain), token))
        self.automaton.make_automaton()
        self.fits = lru_cache(maxsize=1 << 20)(self._fits)

    def encode(self, text: str) -> list[int]:
        """Ids of a text without white space at its ends."""
        if piece := latin_piece(text):
            return [self.vocabulary[x] for x in self._piece(piece)]
        parts = self.special_pattern.split(text) if self.special_pattern else [text]
        ids = []
        for part in parts:
            if part in self.special:
                ids.append(self.special[part])
            elif part:
                for piece, _ in self.splitter.pre_tokenize_str(self.normalizer.normalize_str(part)):
                    ids += map(self.vocabulary.__getitem__, self._piece(piece))
        return ids

    def _piece(self, piece: str) -> list[str]:
        size, fits = len(piece), self.fits
        last: list[str | None] = [None] * (size + 1)
        starts = [0] * (size + 1)
        for end, (length, token) in self.automaton.iter(piece + "\0"):
            # The zero stands behind the last character, so tokens that end the word end there,
            # and no others may end at the last character.
            start = end + 1 - length
            end = end if end == size else end + 1
            if last[end] is None and (end < size or start + length > size):
                before = last[start]
                if (before is not None or not start) and fits(before, token):
                    last[end], starts[end] = token, start
        tokens, end = [], size
        while end:
            tokens.append(last[end])
            end = starts[end]
        return tokens[::-1]

    def _spine(self, token: str, side: int) -> list[tuple[str, int]]:
        """The token, its half on this side, that one's half, and so on down to a character.

        With each part stands the rank of the merge that takes it into the one before it.
        """
        parts, merged = [], len(self.ranks)
        while True:
            parts.append((token, merged))
            if token not in self.halves:
                return parts
            merged = self.ranks[self.halves[token]]
            token = self.halves[token][side]

    def _fits(self, before: str | None, token: str) -> bool:
        """Whether merging the characters of the two tokens gives just these two.

        Only a merge across their border could prevent it. Going back through the merges of
        both, the latest first, shows every two parts that ever meet there; they would
        merge if their pair ranked before what they were merged into instead.
        """
        if before is None:
            return self._stands(token)
        if not self.fits(None, token):
            return False
        left, right = self._spine(before, 1), self._spine(token, 0)
        i = j = 0
        while True:
            (one, one_merged), (two, two_merged) = left[i], right[j]
            rank = self.ranks.get((one, two), len(self.ranks))
            if rank < one_merged and (rank < two_merged or rank == two_merged < len(self.ranks)):
                return False
            made = left[i + 1][1] if i + 1 < len(left) else -1
            if j + 1 < len(right) and right[j + 1][1] >= made:
                j += 1
            elif made >= 0:
                i += 1
            else:
                return True

    def _stands(self, token: str) -> bool:
        """Whether the token's own characters are merged into it."""
        plain = token.removesuffix(self.suffix) if self.suffix else token
        parts = [*plain[:-1], plain[-1] + token[len(plain) :]] if plain else [token]
        while len(parts) > 1:
            pairs = zip(parts, parts[1:], strict=False)
            rank, i = min((self.ranks.get(pair, len(self.ranks)), i) for i, pair in enumerate(pairs))
            if rank == len(self.ranks):
                return False
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return True


@lru_cache(maxsize=2)
def _loaded(path: str) -> tuple[Words, list[str]]:
    """A worker's encoder and the tokens by id."""
    encoder = PrefixEncoder(path)
    names = {i: token for token, i in (encoder.vocabulary | encoder.special).items()}
    return Words(encoder.encode), [names.get(i, "") for i in range(max(names) + 1)]


def encode(docs: DataFrame, path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode whole texts with the tokenizer in the file ``path``, then decode the ids again.

    ``path`` must be readable on every worker. Returns the key, ``ids`` (array<int>, as the
    tokenizers library gives them without truncation, padding or added special tokens)
    and ``decoded`` (the tokens of the ids, joined as that library's decoder-less ``decode`` does).
    A null text counts as empty and has no ids.
    """
    rows = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, tokens = _loaded(path)
        for batch in batches:
            for part, data, offsets in text_runs(batch):
                raw = data.tobytes()
                ids = [words.text(raw[a:b]) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
                numbers = np.frombuffer(b"".join(ids), dtype="<u4").astype(np.int32)
                counts = np.array([len(x) // 4 for x in ids])
                names = list(map(tokens.__getitem__, numbers.tolist()))
                ends = np.cumsum(counts).tolist()
                decoded = [" ".join(names[b - n : b]) for b, n in zip(ends, counts.tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), lists(numbers, counts), pa.array(decoded, type=pa.string())],
                    names=["id", "ids", "decoded"],
                )

    return rows.mapInArrow(encoded, f"id {id_type}, ids array<int>, decoded string").withColumnRenamed("id", key)
