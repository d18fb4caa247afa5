"""Training-data operators on small made-up texts and vectors, odd rows included."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from candlewick.llm.encoding import encode, tokenizer_path
from candlewick.llm.groups import components
from candlewick.llm.licenses import scan_licenses
from candlewick.llm.near_duplicates import near_duplicates
from candlewick.llm.nearest_vectors import nearest_vectors, scaled
from candlewick.llm import packing
from candlewick.llm.packing import pack
from candlewick.llm.passages import remove_repeated_passages
from candlewick.llm.quality import text_quality
from candlewick.llm.repeated_lines import remove_repeated_lines
from candlewick.llm.toxicity import score_toxicity
from candlewick.llm.vector_duplicates import vector_duplicates

SCHEMA = "doc_id long, text string, lang string, id string, size int"


def words(seed: int, count: int) -> str:
    """Made-up words, the same for the same seed."""
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abdeiklmnorstu", k=pick.randint(2, 8))) for _ in range(count))


def table(spark, texts):
    """Documents with ids from 0 and extra columns whose names operators use inside."""
    return spark.createDataFrame([(i, x, "en", "other", 7) for i, x in enumerate(texts)], SCHEMA)


ODD = [None, "", " \n\t ", "one", "Ünï çödé — 😀 中文", "x" * 5000, "a b " * 3000]

#: Made-up words with punctuation, capitals and letters beyond ASCII.
SPELLINGS = "Étude!!! ÉTUDE, dogs' ªº? Straße### İx. ǅa-b <|startoftext|>, _a_ ĳ+= e\u0301. x<\u0338 42%"


def by_id(df):
    """Rows by document."""
    return {row["doc_id"]: row for row in df.collect()}


def test_near_duplicates_match_all_pairs(spark):
    base = words(1, 120).split()
    texts = [*ODD, " ".join(base), " ".join(base), " ".join(base).upper()]
    for i in range(40):  # copies that drift away from the base
        changed = list(base)
        for place in random.Random(i).sample(range(120), i % 12):
            changed[place] = f"new{i}"
        texts.append(" ".join(changed))
    sets = []
    for text in texts:
        parts = (text or "").encode().lower().split()
        whole = {tuple(parts)} if parts else set()
        sets.append({tuple(parts[i : i + 5]) for i in range(len(parts) - 4)} or whole)
    group = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    found = by_id(near_duplicates(table(spark, texts)))
    for i, members in enumerate(sets):
        assert tuple(found[i])[1:] == (len(members), group[i], group[i] == i)


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 99), (7, 7)], "a long, b long")
    found = {row["id"]: row["component"] for row in components(links).collect()}
    assert found == {i: 0 for i in range(61)} | {99: 99, 100: 99}


def test_encoding_equals_the_tokenizers_library(spark):
    texts = [*ODD, words(2, 400), SPELLINGS, "It's 42, isn't it?! <|endoftext|>x <|ENDOFTEXT|> İ, é́. ….", "ha" * 50]
    library = Tokenizer.from_file(tokenizer_path())
    found = by_id(encode(table(spark, texts), tokenizer_path()))
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert found[i]["ids"] == ids
        assert found[i]["decoded"] == library.decode(ids, skip_special_tokens=False)


def test_packing_holds_every_token_once_without_gaps(spark):
    texts = [*ODD, SPELLINGS, *(words(i, 30 * i) for i in range(12))]
    library = Tokenizer.from_file(tokenizer_path())
    pieces = pack(table(spark, texts), tokenizer_path(), length=256).collect()
    for i, text in enumerate(texts):
        own = sorted((x for x in pieces if x["doc_id"] == i), key=lambda x: x["start"])
        ids = np.frombuffer(b"".join(x["ids"] for x in own), dtype="<u4").tolist()
        assert ids == [*library.encode(text or "", add_special_tokens=False).ids, 2]
        assert all(x["doc_tokens"] == len(ids) and len(x["ids"]) == 4 * x["length"] for x in own)
    ends = {}
    for x in sorted(pieces, key=lambda x: (x["sequence_id"], x["offset"])):
        assert x["offset"] == ends.get(x["sequence_id"], 0)
        ends[x["sequence_id"]] = x["offset"] + x["length"]
    assert sorted(ends.values(), reverse=True)[:-1] == [256] * (len(ends) - 1)


@pytest.mark.parametrize("shard_bytes", [packing.SHARD_BYTES, 2000])
def test_packing_puts_related_documents_together(spark, monkeypatch, shard_bytes):
    monkeypatch.setattr(packing, "SHARD_BYTES", shard_bytes)
    texts = [" ".join([words(i % 40, 40), words(50 + i, 5)]) for i in range(240)]
    followers = {}
    for x in pack(table(spark, texts), tokenizer_path(), length=1024).collect():
        followers.setdefault(x["sequence_id"], []).append((x["offset"], x["doc_id"] % 40))
    pairs = [(a[1], b[1]) for x in followers.values() for a, b in zip(sorted(x), sorted(x)[1:], strict=False)]
    assert sum(a == b for a, b in pairs) > 0.4 * len(pairs)  # by chance it would be 2%


def test_repeated_lines_go_after_their_first_place(spark):
    texts = [*ODD, "a\nb\nc\nd", "x\na\nb\nc\nd\ny", "a\nb", "\n\n\n\n", "\n\n\n\n", "q\nq\nq\nq\nq"]
    texts += ["r\nr\nr\nr\nr\nr\nr", *["one\r\n\r\n\r\n\r\ntwo\r\n", "three\r\n\r\n\r\n\r\nfour\r\n"]]
    found = by_id(remove_repeated_lines(table(spark, texts)))
    n = len(ODD)
    assert [found[i]["text"] for i in range(n + 1)] == texts[: n + 1]
    assert (found[n + 1]["text"], found[n + 1]["removed_lines"]) == ("x\ny", [1, 2, 3, 4])
    assert [found[i]["text"] for i in range(n + 2, n + 5)] == texts[n + 2 : n + 5]
    # Windows that overlap the first one stay; the first occurrence is never cut.
    assert found[n + 5]["text"] == texts[n + 5]
    assert (found[n + 6]["text"], found[n + 6]["removed_lines"]) == ("r\nr\nr", [3, 4, 5, 6])
    assert [found[i]["text"] for i in (n + 7, n + 8)] == texts[n + 7 :]
    assert found[n]["size"] == 7


def test_repeated_lines_match_a_plain_search(spark):
    pick = random.Random(5)
    texts = ["\n".join(pick.choices("abc ", k=pick.randint(0, 14))) for _ in range(60)]
    first, marked = {}, {}
    for i, text in enumerate(texts):
        lines = text.split("\n")
        for at in range(len(lines) - 2):
            window = tuple(lines[at : at + 3])
            place = first.setdefault(window, (i, at))
            if any(x.strip() for x in window) and (place[0] != i or at >= place[1] + 3):
                marked.setdefault(i, set()).update(range(at, at + 3))
    for i, row in by_id(remove_repeated_lines(table(spark, texts))).items():
        gone = marked.get(i, set())
        assert row["removed_lines"] == sorted(gone)
        assert row["text"] == "\n".join(x for n, x in enumerate(texts[i].split("\n")) if n not in gone)


def test_repeated_passages_go_and_other_text_stays(spark):
    passage = words(3, 80)
    texts = [*ODD[:6], f"{words(4, 60)} {passage} {words(5, 60)}", f"{words(6, 33)} {passage} {words(7, 41)}"]
    found = by_id(remove_repeated_passages(table(spark, texts)))
    assert [found[i]["text"] for i in range(5)] == texts[:5]
    assert found[6]["text"] == texts[6]
    left = found[7]["text"]
    (span,) = found[7]["removed_passages"]
    removed = texts[7][span["start"] : span["start"] + span["length"]]
    assert removed in passage + " " and len(removed) > 0.6 * len(passage)
    assert left == texts[7].replace(removed, "") and left.endswith(words(7, 41))


def test_repeated_passages_in_text_without_spaces(spark):
    random = np.random.default_rng(12)

    def characters(count: int) -> str:  # made-up text of Chinese characters
        return "".join(map(chr, random.integers(0x4E00, 0x9000, count)))

    passage = characters(300)
    texts = [characters(250) + passage + characters(200), characters(107) + passage + characters(90), characters(400)]
    found = by_id(remove_repeated_passages(table(spark, texts)))
    assert [found[i]["text"] for i in (0, 2)] == [texts[0], texts[2]]
    (span,) = found[1]["removed_passages"]
    removed = texts[1][span["start"] : span["start"] + span["length"]]
    assert removed in passage and len(removed) > 0.6 * len(passage)


def test_common_phrases_from_different_places_are_no_passage(spark):
    text = words(100, 240).split()
    phrases = [" ".join(text[i : i + 12]) for i in range(0, 240, 4)]  # they overlap, none has 120 bytes
    earlier = [f"{words(200 + i, 30)} {x} {words(300 + i, 30)}" for i, x in enumerate(phrases)]
    texts = [*earlier, " ".join(text), " ".join(text[80:200])]
    found = by_id(remove_repeated_passages(table(spark, texts)))
    assert [found[i]["text"] for i in range(61)] == texts[:61]
    assert len(found[61]["text"]) < 0.2 * len(texts[61])  # these phrases stood together before


def test_quality_keeps_good_text_and_rejects_junk(spark):
    known = words(0, 60).split()
    good = [" ".join(random.Random(i).choices(known, k=150)) for i in range(60)]
    junk = [" ".join(f"{x.upper()}#%$" for x in words(i, 90).split()) for i in range(5)]
    docs = table(spark, [*good, *junk, None, ""])
    found = by_id(text_quality(docs, docs.where("doc_id < 40")))
    assert all(found[i]["kept"] for i in range(40, 60)) and not any(found[i]["kept"] for i in range(60, 67))
    assert found[65]["perplexity"] is None
    assert all(x["kept"] for x in text_quality(table(spark, good), docs.where("false")).collect())


def test_toxicity_on_documents_that_were_not_learned_from(spark):
    # The insult is made up for this test.
    texts = [f"{words(i, 60)} {'gromblink' if i % 4 == 0 else ''}" for i in range(400)]
    docs = table(spark, [*texts, None, ""])
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)] + [(9999, 1)], "doc_id long, toxic int")
    found = by_id(score_toxicity(docs, labels))
    assert all((found[i]["score"] >= 0.3) == (i % 4 == 0) for i in range(400))
    assert found[0]["evidence"][0]["label"] == 1 and 0 <= found[400]["score"] < 0.3
    assert {x["score"] for x in score_toxicity(docs, labels.where("false")).collect()} == {0.0}


def test_licences_by_ordered_sentences(spark):
    grant = "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following conditions are met:"
    source = "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer."
    binary = "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."
    texts = [*ODD, "Text\nReleased under the MIT License.\nmore", f"{grant}\n\n1. {source}\n2. {binary}", f"{source} {grant}"]
    names = "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."
    two, three = f"{grant}\n\n1. {source}\n2. {binary}", f"{grant}\n\n1. {source}\n2. {binary}\n3. {names}"
    texts += [three, f"{three}\n\n{two}"]
    found = by_id(scan_licenses(table(spark, texts)))
    assert [found[i]["licenses"] for i in range(len(texts))] == [[]] * len(ODD) + [
        ["MIT"], ["BSD-2-Clause"], [], ["BSD-3-Clause"], ["BSD-2-Clause", "BSD-3-Clause"]
    ]


def test_licences_by_notices_and_tags(spark):
    free = "# This {0} is free software; you can redistribute it and/or modify\n# it under the terms of the GNU {1} as published by\n# the Free Software Foundation; either version {2} of the License, or\n# (at your option) any later version.\n#\n"
    hope = "# This {0} is distributed in the hope that it will be useful,\n# but WITHOUT ANY WARRANTY; without even the implied warranty of\n# MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE."
    notices = {
        free.format("program", "General Public License", 2) + hope.format("program"): ["GPL-2.0-or-later"],
        free.format("program", "General Public License", 3) + hope.format("program"): ["GPL-3.0-or-later"],
        free.format("library", "Lesser General Public License", "2.1") + hope.format("library"): ["LGPL-2.1-or-later"],
        free.format("program", "General Public License", 2): [],
        "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy": ["MPL-2.0"],
        "Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted.": ["0BSD"],
        "// SPDX-License-Identifier: MIT\ncode": ["MIT"],
        "/* SPDX-License-Identifier: (GPL-2.0 WITH Linux-syscall-note) OR BSD-3-Clause */": ["BSD-3-Clause", "GPL-2.0-only"],
        "SPDX-License-Identifier: LGPL-2.1+\nSPDX-License-Identifier: Apache-2.0. Then AND so on": ["Apache-2.0", "LGPL-2.1-or-later"],
        "SPDX-License-Identifier: \nMIT": [],
    }
    found = by_id(scan_licenses(table(spark, list(notices))))
    assert [found[i]["licenses"] for i in range(len(notices))] == list(notices.values())


def vectors(spark, rows):
    """Vectors with ids from 0."""
    return spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<double>")


def test_vector_links_and_nearest_match_all_pairs(spark):
    pick = np.random.default_rng(1)
    base = pick.standard_normal((150, 16))
    near = base[:60] + 0.12 * pick.standard_normal((60, 16))
    rows = [x.tolist() for x in np.r_[base, near, near[:20]]]
    odd = [None, [0.0] * 16, [float("nan")] * 16, [float("inf")] + [1.0] * 15, [None] + [1.0] * 15, [1.0, 2.0], []]
    frame = vectors(spark, rows + odd)
    unit = np.array(rows) / np.linalg.norm(rows, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    group = np.arange(len(rows))
    for _ in rows:
        group = np.array([group[linked[i]].min() for i in range(len(rows))])
    found = {x["vec_id"]: x for x in vector_duplicates(frame).collect()}
    for i in range(len(rows)):
        assert tuple(found[i])[1:] == (linked[i].sum() - 1, group[i], group[i] == i)
    assert all(tuple(found[len(rows) + i])[1:] == (0, len(rows) + i, True) for i in range(len(odd)))

    whole = np.floor(64 * np.array(rows)).astype(np.int64)
    top = nearest_vectors(frame.select("vec_id", scaled(frame["embedding"]).alias("vector")), frame["vec_id"] % 20 == 0)
    result = sorted(tuple(x) for x in top.where("query_id < 230").collect())
    zeros = len(rows) + 1
    whole = np.r_[whole, np.zeros((2, 16), dtype=np.int64)]
    expected = []
    for query in range(0, len(rows), 20):
        scores = whole @ whole[query]
        order = [i for i in np.lexsort((np.arange(len(whole)), -scores)) if i not in (query, len(rows))]
        expected += [(query, rank + 1, int(i), int(scores[i])) for rank, i in enumerate(order[:20])]
    assert zeros == len(whole) - 1 and result == expected


@pytest.mark.parametrize(
    "job", [near_duplicates, remove_repeated_lines, remove_repeated_passages, scan_licenses]
)
def test_empty_tables_and_null_keys(spark, job):
    assert job(table(spark, ["x"]).where("false")).count() == 0
    rows = spark.createDataFrame([(None, "a\nb\nc"), (None, "a\nb\nc"), (1, None), (1, None)], "doc_id long, text string")
    assert job(rows).count() == 4


def test_empty_tables_for_packing_encoding_and_vectors(spark):
    none = table(spark, ["x"]).where("false")
    assert pack(none, tokenizer_path()).count() == encode(none, tokenizer_path()).count() == 0
    assert vector_duplicates(vectors(spark, [[1.0]]).where("false")).count() == 0
    assert text_quality(none, none).count() == 0


def test_checksum_of_packed_ids(spark):
    (piece,) = pack(table(spark, ["the same"]), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).selectExpr(
        "crc32(ids) AS crc", "ids"
    ).collect()
    assert piece["crc"] == zlib.crc32(piece["ids"])
