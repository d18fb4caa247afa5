"""The quality model against the same model counted gram by gram, on small made-up texts."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from candlewick.llm.quality import text_quality
from tests.llm.test_texts import by_id, table


def plain_perplexity(trusted: list[str], text: str, alphabet: int) -> float:
    """Modified Kneser-Ney over four characters, without any join."""

    def grams(x: str) -> list[str]:
        padded = "\0\0\0" + x
        return [padded[i : i + 4] for i in range(len(x))]

    levels = [Counter(g for x in trusted for g in grams(x))]
    for _ in range(3):
        levels.append(Counter(g[1:] for g in levels[-1]))

    def chance(gram: str) -> float:
        if not gram:
            return 1 / alphabet
        level = levels[4 - len(gram)]
        n1, n2, n3, n4 = (max(1, sum(x == n for x in level.values())) for n in (1, 2, 3, 4))
        share = n1 / (n1 + 2 * n2)
        taken = [1 - 2 * share * n2 / n1, 2 - 3 * share * n3 / n2, 3 - 4 * share * n4 / n3]
        discounts = [0, *(min(max(x, 0.1), most) for most, x in enumerate(taken, 1))]
        same = [n for g, n in level.items() if g[:-1] == gram[:-1]]
        if not same:
            return chance(gram[1:])
        n, rest = level[gram], sum(discounts[min(x, 3)] for x in same)
        return (n - discounts[min(n, 3)] + rest * chance(gram[1:])) / sum(same)

    return 2 ** (-sum(math.log2(chance(g)) for g in grams(text)) / len(text))


def made_up(letters: str, seed: int) -> str:
    """A text of made-up words, thirty for each set of letters."""
    pick = random.Random(letters)
    known = ["".join(pick.choices(letters, k=pick.randint(2, 8))) for _ in range(30)]
    return " ".join(random.Random(seed).choices(known, k=150))


def test_perplexity_equals_the_plain_model(spark):
    texts = ["Да нет 中文 😀", "да, да: наше слово", "abab abba", "нет слов abc"]
    docs = table(spark, texts)
    found = by_id(text_quality(docs, docs.where("doc_id < 2")))
    # An emoji is two units of UTF-16.
    units = ["".join(map(chr, memoryview(x.encode("utf-16-le")).cast("H"))) for x in texts]
    alphabet = len(set("".join(units)))
    for i, text in enumerate(units):
        assert found[i]["perplexity"] == pytest.approx(plain_perplexity(units[:2], text, alphabet))


def test_letters_of_every_script_tell_good_text_from_junk(spark):
    for good, junk in (("абвгде", "жзиклм"), ("的一是不了人", "我在有他这中")):
        docs = table(spark, [*(made_up(good, i) for i in range(45)), made_up(junk, 0)])
        found = by_id(text_quality(docs, docs.where("doc_id < 40")))
        assert [found[i]["kept"] for i in range(40, 46)] == [True] * 5 + [False]
