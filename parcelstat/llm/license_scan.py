"""Licence notices in texts, by the overlap of their word pairs with known notices."""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelstat.session import table_path

#: Usual notices, by SPDX identifier.
NOTICES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.'),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("AGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 2 of the License, or (at your option) any later version."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("LGPL-2.1", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 2.1 of the License, or (at your option) any later version."),
    ("LGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("BSD-2-Clause", 'Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution. THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED.'),
    ("BSD-3-Clause", 'Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution. 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission. THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED.'),
    ("CC0-1.0", "To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring rights to this software to the public domain worldwide."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("MIT", 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:'),
)
#: Words that most texts have.
_COMMON = set("0 1 2 3 4 a above all and any are as at by either following for free from in is it its may must not of on or other that the this to under use used with without work you".split())


def _pairs_of(text: str) -> list[str]:
    words = re.findall("[a-z0-9]+", text.lower())
    return sorted({f"{a} {b}" for a, b in zip(words, words[1:], strict=False)})


def _telling_words(pairs: list[str], least: int) -> set[str]:
    """Words one of which is in any text that has ``least`` of these pairs, rather uncommon ones."""
    left, out = set(pairs), set()
    for word in sorted({w for p in pairs for w in p.split()}, key=lambda w: (w in _COMMON, -len(w), w)):
        if len(left) < least:
            break
        left = {p for p in left if word not in p.split()}
        out.add(word)
    return out


def _with(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then`` of a value that is worked out once."""
    return F.transform(F.array(value), then)[0]


def licences(documents: DataFrame, notices: Sequence[tuple[str, str]] = NOTICES, least: float = 0.85) -> DataFrame:
    """doc_id, line, licence and dice for each licence notice in a row of ``documents`` (doc_id, text); line is where it begins.

    Notices may span lines or stand within longer ones. Passages and notices are compared as sets of pairs of neighbouring
    words, lower-cased and without punctuation. Their Dice coefficient, twice the common pairs by all pairs, must reach
    ``least``. A passage is at least as long as the notice, unless its lines are shorter. Of overlapping finds the one with
    the most common pairs counts, then the closest, then the first by name. Null and empty texts have none; repeated rows
    have theirs each; further columns are ignored.
    """
    known = [(name, p, math.ceil(len(p) * least / (2 - least) - 1e-9)) for name, p in sorted((name, _pairs_of(text)) for name, text in notices) if p]
    telling = sorted(set().union(*(_telling_words(p, need) for _, p, need in known)))
    kind = "array<struct<licence:string,pairs:array<string>,size:int,need:int,most:int>>"
    templates = F.array(*[F.struct(F.lit(name), F.array(*map(F.lit, p)), F.lit(len(p)), F.lit(need), F.lit(int(len(p) * (2 - least) / least + 1e-9))) for name, p, need in known]).cast(kind)

    def passages(t: Column, pairs: Column, lines: Column) -> Column:
        """The closest passage from each place where a notice may begin."""

        def measured(hits: Column, a: Column, b: Column) -> Column:
            first, last = hits[a]["at"], hits[b]["at"]
            common = F.size(F.array_distinct(F.slice(hits, a + 1, b - a + 1)["pair"]))
            own = F.size(F.array_distinct(F.slice(pairs, first + 1, last - first + 1)))
            around = lines[last + 1]["first"] + lines[last + 1]["words"] - lines[first]["first"] - 1
            size = F.greatest(own, F.least(t["size"], around))
            return F.struct((1 - 2.0 * common / (t["size"] + size)).alias("apart"), (-common).alias("common"), t["licence"].alias("licence"), first.alias("first"), last.alias("last"), lines[first]["line"].alias("line"))

        def from_each(hits: Column) -> Column:
            starts = F.filter(F.sequence(F.lit(0), F.size(hits) - 1), lambda a: (a + t["need"] <= F.size(hits)) & (F.get(hits, a + t["need"] - 1)["at"] - hits[a]["at"] < 10 * t["most"]))
            ends = lambda a: F.filter(F.sequence(a + t["need"] - 1, F.least(F.size(hits) - 1, a + 10 * t["most"])), lambda b: hits[b]["at"] - hits[a]["at"] < 2 * t["most"])
            return F.filter(F.transform(starts, lambda a: F.array_min(F.transform(ends(a), lambda b: measured(hits, a, b)))), lambda x: x["apart"] <= 1 - least + 1e-9)

        hits = F.filter(F.transform(pairs, lambda p, i: F.struct(i.alias("at"), p.alias("pair"))), lambda x: F.array_contains(t["pairs"], x["pair"]))
        return _with(hits, from_each)

    def apart_from_each_other(found: Column) -> Column:
        ranked = F.array_sort(F.transform(found, lambda x: F.struct(x["common"].alias("common"), x["apart"].alias("apart"), x["licence"].alias("licence"), x["first"].alias("first"), x["last"].alias("last"), x["line"].alias("line"))))
        clash = lambda kept, x: F.exists(kept, lambda k: (k["first"] <= x["last"]) & (x["first"] <= k["last"]))
        return F.aggregate(ranked, F.slice(ranked, 1, 0), lambda kept, x: F.when(clash(kept, x), kept).otherwise(F.concat(kept, F.array(x))))

    split = lambda x: F.split(F.lower(x), "[^a-z0-9]+")
    texts = documents.select("doc_id", "text").where(F.arrays_overlap(split(F.col("text")), F.array(*map(F.lit, telling)).cast("array<string>")))
    by_line = F.transform(F.split("text", "\n"), lambda x: F.filter(split(x), lambda w: w != ""))

    def pairs_in(words: Column) -> Column:
        count = F.greatest(F.lit(0), F.size(words) - 1)
        return F.zip_with(F.slice(words, 1, count), F.slice(words, 2, count), lambda x, y: F.concat_ws(" ", x, y))

    def lines_of(by_line: Column) -> Column:
        starts = F.aggregate(by_line, F.array(F.lit(0)), lambda out, x: F.concat(out, F.array(F.element_at(out, -1) + F.size(x))))
        return _with(starts, lambda s: F.flatten(F.transform(by_line, lambda x, i: F.array_repeat(F.struct(i.alias("line"), s[i].alias("first"), F.size(x).alias("words")), F.size(x)))))

    def notices_in(pairs: Column, by_line: Column) -> Column:
        near = F.filter(templates, lambda t: F.size(F.array_intersect(t["pairs"], pairs)) >= t["need"])
        return _with(lines_of(by_line), lambda lines: _with(F.flatten(F.transform(near, lambda t: passages(t, pairs, lines))), apart_from_each_other))

    # Each step reads the one before as a lambda's variable, so that nothing is worked out twice.
    found = texts.select("doc_id", _with(by_line, lambda x: _with(F.flatten(x), lambda words: _with(pairs_in(words), lambda pairs: notices_in(pairs, x)))).alias("found"))
    return found.select("doc_id", F.explode("found").alias("x")).select("doc_id", F.col("x.line").cast("long").alias("line"), "x.licence", (1 - F.col("x.apart")).alias("dice"))


def document_licences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licence notices in documents, to keep or leave out what may not be used."""
    return licences(spark.read.parquet(table_path(sf_dir, "documents")))
