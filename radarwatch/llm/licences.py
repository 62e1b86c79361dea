"""Licence statements in texts, by similarity to templates.

A text is reduced to lower-case words and compared with licence templates by the Dice coefficient
over distinct word pairs: twice the common pairs over the sum of both. Compared are windows of each
template's size anywhere in the text, so a statement may stand inside a longer line. A window can
only be similar if it has one of the template's anchors, a few of its rarer pairs; they show where
to look.

All steps over texts are DataFrame expressions. The templates are a fixed list, so the joined side is small.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from radarwatch.llm.common import read_table

#: Licences by SPDX id, with the names that short statements use.
NAMES = {
    "MIT": ["MIT License"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License"],
    "GPL-2.0": ["GNU General Public License, version 2", "GNU General Public License v2.0", "GNU GPL v2", "GNU GPL version 2"],
    "GPL-3.0": ["GNU General Public License, version 3", "GNU General Public License v3.0", "GNU GPL v3", "GNU GPL version 3"],
    "LGPL-2.1": ["GNU Lesser General Public License, version 2.1", "GNU Lesser General Public License v2.1", "GNU LGPL v2.1", "GNU LGPL version 2.1"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3", "GNU Lesser General Public License v3.0", "GNU LGPL v3", "GNU LGPL version 3"],
    "AGPL-3.0": ["GNU Affero General Public License, version 3", "GNU Affero General Public License v3.0", "GNU AGPL v3", "GNU AGPL version 3"],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "Mozilla Public License 2.0", "MPL 2.0"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License"],
    "ISC": ["ISC License"],
    "CC-BY-4.0": ["CC BY 4.0", "Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC0-1.0": ["CC0 1.0", "CC0 1.0 Universal"],
    "Unlicense": ["Unlicense"],
}
STATEMENTS = ["Licensed under {}", "Licensed under the {}", "Released under {}", "Released under the {}", "Distributed under {}",
              "Distributed under the {}", "Available under {}", "Available under the {}", "Published under the {}",
              "This project is licensed under the {}", "This software is licensed under the {}",
              "This work is licensed under the {}", "This work is licensed under a {}", "Under the terms of the {}"]
_GNU = ("This {} is free software: you can redistribute it and/or modify it under the terms of the GNU {}General Public License "
        "as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version.")
_GNU_ONLY = ("This {} is free software; you can redistribute it and/or modify it under the terms of the GNU {}General Public License "
             "version {} as published by the Free Software Foundation.")
_GNU_TITLE = ("GNU {}GENERAL PUBLIC LICENSE Version {} Copyright (C) {} Free Software Foundation, Inc. {} Everyone is permitted to copy "
              "and distribute verbatim copies of this license document, but changing it is not allowed.")
_CC = ("By exercising the Licensed Rights (defined below), You accept and agree to be bound by the terms and conditions of this Creative "
       "Commons {} 4.0 International Public License (\"Public License\"). To the extent this Public License may be interpreted as a "
       "contract, You are granted the Licensed Rights in consideration of Your acceptance of these terms and conditions, and the Licensor "
       "grants You such rights in consideration of benefits the Licensor receives from making the Licensed Material available under these "
       "terms and conditions.")
_MIT = ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
        "permit persons to whom the Software is furnished to do so, subject to the following conditions:")
_BSD = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"
_BSD_2 = (" 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer."
          " 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer"
          " in the documentation and/or other materials provided with the distribution.")
_BSD_3 = (" 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived"
          " from this software without specific prior written permission.")
_BSD_END = (" THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING,"
            " BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED.")
_ISC = ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies.")
_FSF_ADDRESS = "51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA"
#: Notices that licences ask for, and the licences' own texts: short ones whole, long ones by the
#: title and opening that tell them from their other versions and variants.
NOTICES = {
    "MIT": [_MIT, _MIT + " The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."],
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                   "compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
                   "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/ TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION"],
    "GPL-2.0": [_GNU.format("program", "", "2"), _GNU_ONLY.format("program", "", "2"),
                _GNU_TITLE.format("", "2, June 1991", "1989, 1991", _FSF_ADDRESS)],
    "GPL-3.0": [_GNU.format("program", "", "3"), _GNU_ONLY.format("program", "", "3"),
                _GNU_TITLE.format("", "3, 29 June 2007", "2007", "<https://fsf.org/>")],
    "LGPL-2.1": [_GNU.format("library", "Lesser ", "2.1"), _GNU_ONLY.format("library", "Lesser ", "2.1"),
                 _GNU_TITLE.format("LESSER ", "2.1, February 1999", "1991, 1999", _FSF_ADDRESS)],
    "LGPL-3.0": [_GNU.format("program", "Lesser ", "3"), _GNU_ONLY.format("program", "Lesser ", "3"),
                 _GNU_TITLE.format("LESSER ", "3, 29 June 2007", "2007", "<https://fsf.org/>")],
    "AGPL-3.0": [_GNU.format("program", "Affero ", "3"), _GNU_ONLY.format("program", "Affero ", "3"),
                 _GNU_TITLE.format("AFFERO ", "3, 19 November 2007", "2007", "<https://fsf.org/>")],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
                "distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
                "Mozilla Public License Version 2.0 1. Definitions 1.1. \"Contributor\" means each individual or legal entity that creates, "
                "contributes to the creation of, or owns Covered Software."],
    "BSD-3-Clause": [_BSD, _BSD + _BSD_2 + _BSD_3 + _BSD_END],
    "BSD-2-Clause": [_BSD + _BSD_2 + _BSD_END],
    "ISC": [_ISC],
    "CC-BY-4.0": [_CC.format("Attribution")],
    "CC-BY-SA-4.0": [_CC.format("Attribution-ShareAlike")],
    "CC-BY-NC-4.0": [_CC.format("Attribution-NonCommercial")],
    "CC0-1.0": ["To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
                "The laws of most jurisdictions throughout the world automatically confer exclusive Copyright and Related Rights (defined below) "
                "upon the creator and subsequent owner(s) (each and all, an \"owner\") of an original work of authorship and/or a database (each, a \"Work\")."],
    "Unlicense": ["This is free and unencumbered software released into the public domain.",
                  "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, use, compile, "
                  "sell, or distribute this software, either in source code form or as a compiled binary, for any purpose, commercial or "
                  "non-commercial, and by any means."],
}
THRESHOLD = 0.8


def templates() -> list[tuple[str, str]]:
    """(licence, text) of every template."""
    short = [(spdx, s.format(name)) for spdx, names in NAMES.items() for name in names for s in STATEMENTS]
    return short + [(spdx, text) for spdx, texts in NOTICES.items() for text in texts]


def word_pairs(text: Column) -> Column:
    """Hashes of a text's pairs of neighbouring words, in order; case and punctuation don't count."""
    plain = F.array_remove(F.split(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "), " "), "")
    rest = lambda w: F.greatest(F.size(w) - 1, F.lit(0))
    paired = lambda w: F.zip_with(F.slice(w, F.lit(1), rest(w)), F.slice(w, F.lit(2), rest(w)), lambda a, b: F.xxhash64(a, b))
    return F.transform(F.array(plain), paired)[0]


def anchors(spark: SparkSession, threshold: float) -> list[tuple[int, int, int]]:
    """(pair, template, place in it): pairs of which every passage similar to the template has one.

    A similar passage has at least `threshold / (2 - threshold)` of the template's distinct pairs,
    so it can't lack all of any larger choice than the rest. Pairs that few licences share and long
    words are chosen, as they are rare in other texts.
    """
    listed = templates()
    texts = spark.range(1).select(F.array(*[word_pairs(F.lit(text)) for _, text in listed])).first()[0]
    users = defaultdict(set)
    for (licence, _), pairs in zip(listed, texts):
        for pair in pairs:
            users[pair].add(licence)
    chosen = []
    for i, ((_, text), pairs) in enumerate(zip(listed, texts)):
        plain = re.sub(r"[\W_]+", " ", text).split()
        length = {pair: len(plain[at] + plain[at + 1]) for at, pair in enumerate(pairs)}
        ranked = sorted(length, key=lambda pair: (len(users[pair]), -length[pair], pair))
        needed = math.ceil(len(ranked) * threshold / (2 - threshold) - 1e-9)
        rare = set(ranked[:len(ranked) - needed + 1])
        chosen += [(pair, i, at) for at, pair in enumerate(pairs) if pair in rare]
    return chosen


def _apart(found: Column) -> Column:
    """Of passages that overlap, the one with the highest gain."""
    overlaps = lambda a, b: (a["start"] < b["end"]) & (b["start"] < a["end"])
    return F.aggregate(found, F.slice(found, 1, 0), lambda kept, x: F.when(F.exists(kept, lambda k: overlaps(k, x)), kept).otherwise(
        F.concat(kept, F.array(x))))


def licence_statements(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Licences stated in each document: doc_id, licence, similarity (the best), passages (how many match).

    Reads `doc_id` and `text`. Documents without a statement, also null and empty ones, give no row;
    rows with equal ids are judged apart. Of overlapping passages, the one with the most common pairs
    beyond those that differ counts, so a version or variant wins where it fits best.
    """
    spark, listed = docs.sparkSession, templates()
    marks = anchors(spark, threshold)
    own = spark.createDataFrame([(i, *t) for i, t in enumerate(listed)], "template int, licence string, words string").select(
        "template", "licence", word_pairs(F.col("words")).alias("own"))
    known = spark.createDataFrame(marks, "pair long, template int, at int").join(F.broadcast(own), "template")
    reach = 2 * max(len(text.split()) for _, text in listed)  # pairs around an anchor that any window can cover

    numbered = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), word_pairs(F.col("text")).alias("pairs"))
    pairs, known_pairs = F.col("pairs"), sorted({m[0] for m in marks})
    places = F.array_compact(F.transform(pairs, lambda x, i: F.when(x.isin(known_pairs), i)))
    first = lambda i: F.greatest(i - reach, F.lit(0))
    around = F.transform(places, lambda i: F.struct(F.get(pairs, i).alias("pair"), i.alias("place"), first(i).alias("first"),
                                                    F.slice(pairs, first(i) + 1, F.lit(2 * reach)).alias("near")))
    met = numbered.select("doc_id", "row", F.explode_outer(around).alias("m")).select("doc_id", "row", "m.*").join(F.broadcast(known), "pair")

    # Windows of the template's size where the anchor puts it, and longer ones for texts with words added.
    more = F.floor(F.size("own") / 8).cast("int")
    window = lambda before, after: F.struct(F.greatest(F.col("place") - F.col("at") - before, F.col("first")).alias("start"),
                                            (F.col("place") - F.col("at") + F.size("own") + after).alias("end"))
    none = F.lit(0)
    windows = F.array_distinct(F.array(window(none, none), window(none, more), window(more, none)))
    met = met.select("doc_id", "row", "template", "licence", "own", "near", "first", F.explode(windows).alias("w"))
    inside = F.array_distinct(F.slice("near", F.col("w.start") - F.col("first") + 1, F.col("w.end") - F.col("w.start")))
    met = met.select("doc_id", "row", "template", "licence", "w.*", F.transform(F.array(inside), lambda x: F.struct(
        F.size(F.array_intersect(x, F.col("own"))).alias("common"), (F.size(x) + F.size(F.array_distinct("own"))).alias("sizes")))[0].alias("n"))
    alike = met.withColumn("similarity", 2 * F.col("n.common") / F.col("n.sizes")).where(F.col("similarity") >= threshold)
    ranked = F.struct((3 * F.col("n.common") - F.col("n.sizes")).alias("gain"), "similarity", (-F.col("template")).alias("order"), "start", "end", "licence")
    found = alike.groupBy("doc_id", "row").agg(F.sort_array(F.collect_set(ranked), asc=False).alias("found"))
    return found.select("doc_id", "row", F.explode(_apart(F.col("found"))).alias("best")).groupBy("doc_id", "row", F.col("best.licence").alias("licence")).agg(
        F.max("best.similarity").alias("similarity"), F.count("*").alias("passages")).drop("row")


def document_licences(spark: SparkSession, root: str) -> DataFrame:
    """Licences stated in all documents."""
    return licence_statements(read_table(spark, root, "documents"))
