"""Licence detection by known sentences and ordered rules over them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Known licence sentences in normal form: lower case, runs of other signs as one space.
SENTENCES = {
    "apache-notice": "licensed under the apache license version 2 0",
    "apache-comply": (
        "licensed under the apache license version 2 0 the license you may not use this file except in "
        "compliance with the license"
    ),
    "apache-copy": "you may obtain a copy of the license at",
    "apache-as-is": (
        "unless required by applicable law or agreed to in writing software distributed under the license "
        "is distributed on an as is basis without warranties or conditions of any kind either express or implied"
    ),
    "mit-notice": "released under the mit license",
    "mit-licensed": "licensed under the mit license",
    "mit-grant": (
        "permission is hereby granted free of charge to any person obtaining a copy of this software and "
        "associated documentation files the software to deal in the software without restriction including "
        "without limitation the rights to use copy modify merge publish distribute sublicense and or sell "
        "copies of the software and to permit persons to whom the software is furnished to do so subject to "
        "the following conditions"
    ),
    "mit-keep": (
        "the above copyright notice and this permission notice shall be included in all copies or "
        "substantial portions of the software"
    ),
    "gpl3-notice": "this work is licensed under the gnu general public license version 3",
    "gpl-free": (
        "this program is free software you can redistribute it and or modify it under the terms of the gnu "
        "general public license as published by the free software foundation either version 3 of the license "
        "or at your option any later version"
    ),
    "gpl2-notice": "this work is licensed under the gnu general public license version 2",
    "gpl2-only": (
        "this program is free software you can redistribute it and or modify it under the terms of the gnu "
        "general public license version 2 as published by the free software foundation"
    ),
    "gpl2-free": (
        "this program is free software you can redistribute it and or modify it under the terms of the gnu "
        "general public license as published by the free software foundation either version 2 of the license "
        "or at your option any later version"
    ),
    "agpl3-free": (
        "this program is free software you can redistribute it and or modify it under the terms of the gnu "
        "affero general public license as published by the free software foundation either version 3 of the "
        "license or at your option any later version"
    ),
    "lgpl21-free": (
        "this library is free software you can redistribute it and or modify it under the terms of the gnu "
        "lesser general public license as published by the free software foundation either version 2 1 of the "
        "license or at your option any later version"
    ),
    "lgpl3-free": (
        "this library is free software you can redistribute it and or modify it under the terms of the gnu "
        "lesser general public license as published by the free software foundation either version 3 of the "
        "license or at your option any later version"
    ),
    "lgpl-hope": (
        "this library is distributed in the hope that it will be useful but without any warranty without "
        "even the implied warranty of merchantability or fitness for a particular purpose"
    ),
    "gpl-hope": (
        "this program is distributed in the hope that it will be useful but without any warranty without "
        "even the implied warranty of merchantability or fitness for a particular purpose"
    ),
    "bsd-terms": (
        "redistribution and use in source and binary forms with or without modification are permitted "
        "provided that the following conditions are met"
    ),
    "bsd-source": (
        "redistributions of source code must retain the above copyright notice this list of conditions and "
        "the following disclaimer"
    ),
    "bsd-binary": (
        "redistributions in binary form must reproduce the above copyright notice this list of conditions "
        "and the following disclaimer in the documentation and or other materials provided with the distribution"
    ),
    "bsd-names": (
        "neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
        "promote products derived from this software without specific prior written permission"
    ),
    # The full stop of "v. 2.0" ends this sentence.
    "mpl2-form": "this source code form is subject to the terms of the mozilla public license v",
    "isc-grant": (
        "permission to use copy modify and or distribute this software for any purpose with or without fee is "
        "hereby granted provided that the above copyright notice and this permission notice appear in all copies"
    ),
    "isc-older-grant": (
        "permission to use copy modify and distribute this software for any purpose with or without fee is "
        "hereby granted provided that the above copyright notice and this permission notice appear in all copies"
    ),
    "0bsd-grant": (
        "permission to use copy modify and or distribute this software for any purpose with or without fee is "
        "hereby granted"
    ),
    "zlib-grant": (
        "permission is granted to anyone to use this software for any purpose including commercial applications "
        "and to alter it and redistribute it freely subject to the following restrictions"
    ),
    "unlicense-free": "this is free and unencumbered software released into the public domain",
    "cc-by-notice": "licensed under cc by 4 0",
    "cc-by-sa-notice": "licensed under cc by sa 4 0",
    "cc-by-nc-notice": "licensed under cc by nc 4 0",
}

#: Licences by the sentences that state them, in the order in which they must follow one another.
RULES = (
    ("Apache-2.0", ("apache-notice",)),
    ("Apache-2.0", ("apache-comply", "apache-copy", "apache-as-is")),
    ("MIT", ("mit-notice",)),
    ("MIT", ("mit-licensed",)),
    ("MIT", ("mit-grant", "mit-keep")),
    ("GPL-2.0-only", ("gpl2-notice",)),
    ("GPL-2.0-only", ("gpl2-only",)),
    ("GPL-2.0-or-later", ("gpl2-free", "gpl-hope")),
    ("GPL-3.0-only", ("gpl3-notice",)),
    ("GPL-3.0-or-later", ("gpl-free", "gpl-hope")),
    ("AGPL-3.0-or-later", ("agpl3-free", "gpl-hope")),
    ("LGPL-2.1-or-later", ("lgpl21-free", "lgpl-hope")),
    ("LGPL-3.0-or-later", ("lgpl3-free", "lgpl-hope")),
    ("MPL-2.0", ("mpl2-form",)),
    ("ISC", ("isc-grant",)),
    ("ISC", ("isc-older-grant",)),
    ("0BSD", ("0bsd-grant",)),
    ("Zlib", ("zlib-grant",)),
    ("Unlicense", ("unlicense-free",)),
    ("BSD-2-Clause", ("bsd-terms", "bsd-source", "bsd-binary")),
    ("BSD-3-Clause", ("bsd-terms", "bsd-source", "bsd-binary", "bsd-names")),
    ("CC-BY-4.0", ("cc-by-notice",)),
    ("CC-BY-SA-4.0", ("cc-by-sa-notice",)),
    ("CC-BY-NC-4.0", ("cc-by-nc-notice",)),
)

#: Each known sentence has one of these; other texts needn't be cut into sentences.
CUES = "(?i)licen|copyright|redistribut|without any warranty|permission to use|public domain"

_ID = "[A-Za-z0-9](?:[\\w.-]*\\w)?\\+?"
#: A tag line's licence expression: identifiers in brackets or not, joined by AND, OR and WITH.
TAG = f"SPDX-License-Identifier:[ \\t]*(\\(*{_ID}\\)*(?:[ \\t]+(?:AND|OR|WITH)[ \\t]+\\(*{_ID}\\)*)*)"


def normal(sentence: Column) -> Column:
    """Lower case, with every run of signs other than letters and digits as one space."""
    return F.trim(F.regexp_replace(F.lower(sentence), "[^\\p{L}\\p{N}]+", " "))


def tagged(text: Column) -> Column:
    """The licences named in a text's SPDX tags, without exceptions, under their present names."""
    expressions = F.array_join(F.regexp_extract_all(text, F.lit(TAG), F.lit(1)), " AND ")
    licences = F.regexp_replace(expressions, f"WITH[ \\t]+{_ID}", "")
    names = F.filter(F.regexp_extract_all(licences, F.lit(_ID), F.lit(0)), lambda x: ~x.isin("AND", "OR"))
    # The GNU licences once had names without "only", and a plus for "or later".
    return F.transform(
        names,
        lambda x: F.regexp_replace(
            F.regexp_replace(x, "^([AL]?GPL-[\\d.]+)$", "$1-only"), "^([AL]?GPL-[\\d.]+)\\+$", "$1-or-later"
        ),
    )


def scan_licenses(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Licences that each document states.

    Returns the key, ``licenses`` (array<string>, sorted) and ``sentences``
    (array<struct<position, sentence>>): the known sentences in text order. Sentences end
    at an empty line, or at a full stop or other end sign before white space, so a
    sentence may run over several lines; each line is also read by itself. A rule applies when its sentences follow one another in the
    text with no other known sentence between them, unless they begin a longer rule that applies
    there. Licences named in SPDX tags are added. Null and empty texts have no licences.
    """
    known = F.create_map(*[F.lit(x) for name, words in SENTENCES.items() for x in (words, name)])
    sentences = F.split(F.col(text), "(?<=[.!?])\\s+|\\n\\s*\\n")

    def recognised(sentence: Column, position: Column) -> Column:
        """The known sentences that this one is, or that its lines are."""
        readings = F.array_distinct(F.concat(F.array(sentence), F.split(sentence, "\n")))
        names = F.transform(readings, lambda x: F.try_element_at(known, normal(x)))
        return F.transform(
            F.array_compact(names), lambda x: F.struct(position.alias("position"), x.alias("sentence"))
        )

    found = F.flatten(F.transform(sentences, recognised))
    empty = F.array().cast("array<struct<position:int,sentence:string>>")
    cue = F.col(text).rlike(CUES)
    tags = F.when(cue, tagged(F.col(text))).otherwise(F.array().cast("array<string>"))
    seen = docs.select(key, F.when(cue, found).otherwise(empty).alias("sentences"), tags.alias("tags"))
    names = F.concat(F.lit(" "), F.array_join(F.col("sentences.sentence"), " "), F.lit(" "))

    def applies(rule: tuple[str, ...]) -> Column:
        left = names
        for _, longer in RULES:
            if len(longer) > len(rule) and longer[: len(rule)] == rule:
                left = F.replace(left, F.lit(f" {' '.join(longer)} "), F.lit(" | "))
        return F.contains(left, F.lit(f" {' '.join(rule)} "))

    stated = [F.when(applies(rule), F.lit(name)) for name, rule in RULES]
    return seen.select(
        key,
        F.array_sort(F.array_distinct(F.concat(F.array_compact(F.array(*stated)), "tags"))).alias("licenses"),
        "sentences",
    )
