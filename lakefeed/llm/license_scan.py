"""Find license texts by MinHash bands over overlapping word windows."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakefeed.llm.decontamination import computed_once, words_of
from lakefeed.llm.text import prepare
from lakefeed.session import read_source

GNU = (
    "This {0} is free software{1} you can redistribute it and/or modify it under the terms of the GNU {2} as published by "
    "the Free Software Foundation; either version {3} of the License, or (at your option) any later version."
)
#: Family, name and wording of common license texts, file headers and one-line notices.
NOTICES = (
    ("MIT", "MIT", "Released under the MIT License."),
    ("MIT", "MIT", "Licensed under the MIT License."),
    (
        "MIT", "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation "
        'files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, '
        "modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the "
        "Software is furnished to do so, subject to the following conditions: The above copyright notice and this permission notice "
        "shall be included in all copies or substantial portions of the Software.",
    ),
    (
        "ISC", "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    ("Apache", "Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    (
        "Apache", "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the '
        "License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    ("GNU", "GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GNU", "GPL-2.0", GNU.format("program", ";", "General Public License", "2")),
    ("GNU", "GPL-3.0", GNU.format("program", ":", "General Public License", "3")),
    ("GNU", "LGPL-2.1", GNU.format("library", ";", "Lesser General Public License", "2.1")),
    ("GNU", "LGPL-3.0", GNU.format("program", ":", "Lesser General Public License", "3")),
    ("GNU", "AGPL-3.0", GNU.format("program", ":", "Affero General Public License", "3")),
    (
        "BSD", "BSD",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
        "conditions are met: Redistributions of source code must retain the above copyright notice, this list of conditions and the "
        "following disclaimer.",
    ),
    ("MPL", "MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("EPL", "EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0"),
    (
        "Boost", "BSL-1.0",
        "Distributed under the Boost Software License, Version 1.0. (See accompanying file LICENSE_1_0.txt or copy at "
        "http://www.boost.org/LICENSE_1_0.txt)",
    ),
    (
        "zlib", "Zlib",
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and "
        "redistribute it freely, subject to the following restrictions",
    ),
    ("Unlicense", "Unlicense", "This is free and unencumbered software released into the public domain."),
    ("CC", "CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC", "CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC", "CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC", "CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC", "CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC", "CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("reserved", "reserved", "All rights reserved."),
)
#: Longest license texts, in words, that are read in windows of the smallest size; each next size is double.
SMALLEST = 8
WORD_PAIRS = "transform(sequence(0, size(w) - 2), p -> xxhash64(w[p], w[p + 1]))"


def scan_notices(
    docs: DataFrame, notices: Sequence[tuple[str, str, str]] = NOTICES, containment: float = 0.8, bands: int = 24
) -> DataFrame:
    """One row per document and license found in it, with the best ``containment``.

    ``notices`` holds family, name and wording of each text looked for.
    Documents are read in windows twice as long as these texts, at steps of half
    a window, so each text lies whole in some window; sizes double up to the
    longest.  Only word pairs that some notice has are kept, since no other can
    count.  A band is one min-hash of the pairs in a window.  A notice that makes
    up the share ``s`` of them is retrieved with probability
    ``1 - (1 - s) ** bands``, and counts if the share ``containment`` of its word
    pairs is in the window.  Of one family, whose texts differ in few words, the
    best match in a document is reported, or all that match equally well.  Null
    and empty texts hold no notice; repeated rows give one row.
    """
    spark = docs.sparkSession
    wording = spark.createDataFrame(list(notices), "family string, notice string, text string")
    pairs = computed_once(wording, "w", words_of("text")).filter("size(w) > 1").select(
        "family", "notice", F.size("w").alias("words"), F.array_distinct(F.expr(WORD_PAIRS)).alias("wanted")
    )
    rows = pairs.collect()
    known = ", ".join(f"{x}L" for x in sorted({x for row in rows for x in row.wanted}))
    # Sizes with the fewest word pairs that a match of that size can have.
    least: dict[int, int] = {}
    for row in rows:
        size = SMALLEST * 2 ** max(0, math.ceil(math.log2(row.words / SMALLEST)))
        least[size] = min(least.get(size, row.words), math.ceil(containment * len(row.wanted)))
    minima = "array(" + ", ".join(f"array_min(transform({{0}}, x -> xxhash64(x, {b})))" for b in range(bands)) + ")"
    size = F.lit(SMALLEST)
    for longer in sorted(least):
        size = F.when(F.col("words") > longer // 2, longer).otherwise(size) if longer > SMALLEST else size
    templates = spark.createDataFrame(rows, pairs.schema).select(
        "family", "notice", "wanted", size.alias("size"), F.posexplode(F.expr(minima.format("wanted"))).alias("band", "low")
    )
    worded = computed_once(docs.select("doc_id", "text"), "w", words_of("text")).filter("size(w) > 1").select("doc_id", "w")
    marked = computed_once(worded, "m", f"transform({WORD_PAIRS}, x -> if(x in ({known}), x, null))").select("doc_id", "m")
    windows = [
        f"filter(transform(sequence(1, size(m), {n}), s -> struct({n} as size, array_distinct(array_compact(slice(m, s, {2 * n}))) as pairs)), "
        f"x -> size(x.pairs) >= {fewest})"
        for n, fewest in sorted(least.items())
    ]
    read = marked.filter("exists(m, x -> x is not null)").select("doc_id", F.expr(f"inline(concat({', '.join(windows)}))"))
    hits = read.select("*", F.posexplode(F.expr(minima.format("pairs"))).alias("band", "low")).join(F.broadcast(templates), ["size", "band", "low"])
    share = F.size(F.array_intersect("pairs", "wanted")) / F.size("wanted")
    found = hits.select("doc_id", "family", "notice", share.alias("containment")).filter(F.col("containment") >= containment)
    best = found.groupBy("doc_id", "family", "notice").agg(F.max("containment").alias("containment"))
    top = F.max("containment").over(Window.partitionBy("doc_id", "family"))
    return best.withColumn("top", top).filter("containment = top").select("doc_id", "notice", "containment")


def license_notices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """License texts and notices in the documents of the corpus."""
    prepare(spark)
    return scan_notices(read_source(spark, sf_dir, "documents"))
