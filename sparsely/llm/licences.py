"""Licences of files, from notices in them and from licence files above them.

Passages that speak of licensing are compared with known notices by the cosine of
their TF-IDF vectors: single lines, paragraphs of several lines, and whole licence
files, for which ``licence_texts`` has the full texts. A file without a notice of its own takes the licence of the
nearest directory above it that has a licence file.

Notices repeat in very many files, so each distinct passage is compared once.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sparsely.llm.tables import beside, small, staged

#: Public notices, by SPDX identifier: forms used in file headers, and openings of licence texts.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "GNU General Public License Version 3, 29 June 2007"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. You may obtain a copy of the License at'),
    ("MIT", 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:'),
    *(
        (f"{short}-{version}", f"This program is free software: you can redistribute it and/or modify it under the terms of the GNU {name} as published by the Free Software Foundation, either version {number} of the License, or (at your option) any later version.")
        for short, name in (("GPL", "General Public License"), ("LGPL", "Lesser General Public License"))
        for version, number in (("2.1", "2.1") if short == "LGPL" else ("2.0", "2"), ("3.0", "3"))
    ),
]
#: Characters from which on a passage must be all but the same as a notice: long texts share many common words.
LONG, LEAST_OF_LONG = 1000, 0.9
CUE = r"(?i)licen[cs]e|redistribut|permission is hereby"
#: What comment lines begin with.
MARK = r"<!--|//+|/?\*+/?|#+|;+|--+|%+"
LICENCE_FILE = r"(?i)(^|/)(licen[cs]e|copying)(\.\w+)?$"


def known_notices() -> list[tuple[str, str]]:
    """``NOTICES`` and the full licence texts."""
    return NOTICES + [(path.stem, path.read_text("utf-8")) for path in sorted((Path(__file__).parent / "licence_texts").glob("*.txt"))]


def _spoken(path: F.Column, text: F.Column) -> F.Column:
    """What speaks of licensing in a text: lines, and without comment marks paragraphs and comments of several lines; a licence file also as a whole."""
    lines = F.transform(F.split(text, "\r?\n"), lambda s: F.trim(s))
    text = F.regexp_replace(text, "\r\n", "\n")
    bare = lambda s: F.trim(F.regexp_replace(s, rf"(?m)^[ \t]*(?:{MARK})?[ \t]*|[ \t]*(?:\*+/|-->)?[ \t]*$", ""))
    comments = F.transform(F.split(F.regexp_replace(text, rf"(?m)^(?![ \t]*(?:{MARK})).*$", "\0"), "\0"), bare)
    blocks = F.filter(F.concat(F.split(bare(text), "\n\n+"), comments), lambda s: s.contains("\n"))
    whole = F.when(path.rlike(LICENCE_FILE), F.array(text)).otherwise(F.array().cast("array<string>"))
    return F.array_distinct(F.filter(F.concat(lines, blocks, whole), lambda s: s.rlike(CUE)))


def _terms(passage: F.Column) -> F.Column:
    """Words and version numbers of a passage."""
    return F.filter(F.split(F.lower(passage), r"[^\p{L}\p{N}.]+|\.(?!\d)"), lambda w: w != "")


def notice_licences(passages: DataFrame, notices: DataFrame, least: float = 0.6) -> DataFrame:
    """``passage, licence, similarity`` of distinct passages that are like a notice.

    ``passages(passage, files)`` tells in how many files each stands, ``notices`` has licence
    and text. A term's weight falls with the logarithm of the number of files that have it.
    """
    known = notices.select(F.concat_ws(" ", "licence", "text").alias("id"), "licence", F.explode(_terms(F.col("text"))).alias("term"))
    known = known.groupBy("id", "licence", "term").count()
    terms = passages.select(F.xxhash64("passage").alias("id"), "files", F.explode(_terms(F.col("passage"))).alias("term"))
    terms = staged(terms.groupBy("id", "files", "term").count(), "terms")
    n = (passages.agg(F.sum("files")).first()[0] or 0) + 1
    common = staged(terms.groupBy("term").agg(F.sum("files").alias("in_files")), "term_files")
    rarity = 1 + F.log(F.lit(float(n)) / (F.coalesce("in_files", F.lit(0)) + 1)) + F.lit(1.0)
    weigh = lambda rows: beside(rows, common, "term").withColumn("w", F.col("count") * F.greatest(rarity, F.lit(0.1)))
    norm = F.sqrt(F.sum(F.col("w") * F.col("w")).over(Window.partitionBy("id")))
    a = weigh(terms).withColumn("w", F.col("w") / norm).select("id", "term", "w")
    b = weigh(known).withColumn("w", F.col("w") / norm).select(F.col("id").alias("notice"), "licence", "term", F.col("w").alias("v"))
    cosine = a.join(F.broadcast(b), "term").groupBy("id", "notice", "licence").agg(F.sum(F.col("w") * F.col("v")).alias("similarity"))
    best = cosine.groupBy("id").agg(F.max(F.struct("similarity", "licence")).alias("best")).where(F.col("best.similarity") >= least)
    best = beside(passages.select(F.xxhash64("passage").alias("id"), "passage"), staged(best, "best"), "id", "inner")
    return best.select("passage", "best.licence", "best.similarity").where((F.length("passage") < LONG) | (F.col("similarity") >= LEAST_OF_LONG))


def file_licences(files: DataFrame, notices: DataFrame | None = None) -> DataFrame:
    """``path, licence, similarity, found_in`` for each row of ``files(path, text)``, with its other columns but text.

    Every line and paragraph that speaks of licensing is looked at, wherever it stands. ``found_in`` is the
    file itself or the directory whose licence file applies; all three are null if there is
    none. Of several notices the most similar counts, but a full licence text before
    any short one, as licences share sentences. A null text has none; a null path
    inherits nothing.
    """
    files = files.drop("licence", "similarity", "found_in")
    notices = notices or files.sparkSession.createDataFrame(known_notices(), "licence string, text string")
    rows = files.withColumn("_passages", F.when(F.col("text").rlike(CUE), _spoken(F.coalesce("path", F.lit("")), F.col("text")))).drop("text")
    passages = rows.select(F.explode("_passages").alias("passage")).groupBy("passage").agg(F.count("*").alias("files"))
    known = staged(notice_licences(staged(passages, "notices"), notices), "known")

    # Files with notices are few next to all files; each distinct list of passages is resolved once.
    lists = staged(rows.where("size(_passages) > 0").select(F.xxhash64("_passages").alias("_list"), "_passages").distinct(), "lists")
    each = lists.select("_list", F.explode("_passages").alias("passage"))
    own = beside(each, known, "passage", "inner").groupBy("_list").agg(F.max(F.struct(F.length("passage") >= LONG, "similarity", "licence")).alias("_own"))
    rows = beside(rows.withColumn("_list", F.when(F.size("_passages") > 0, F.xxhash64("_passages"))), staged(own, "own"), "_list").drop("_passages", "_list")
    rows = rows.withColumn("_dir", F.regexp_replace("path", "/?[^/]*$", ""))

    above = rows.where(F.col("path").rlike(LICENCE_FILE) & F.col("_own").isNotNull()).groupBy(F.col("_dir").alias("above")).agg(F.max("_own").alias("given"))
    folders = rows.where("_dir is not null").select("_dir").distinct()
    parts = F.split("_dir", "/")
    ancestors = F.concat(F.array(F.lit("")), F.transform(F.sequence(F.lit(1), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/")))
    climbs = folders.select("_dir", F.explode(F.array_distinct(ancestors)).alias("above"))
    nearest = climbs.join(small(staged(above, "licence_files")), "above").groupBy("_dir").agg(F.max(F.struct(F.length("above").alias("n"), "above", "given")).alias("_up"))
    rows = beside(rows, staged(nearest, "folders"), "_dir")
    mine = F.col("_own").isNotNull()
    return rows.select(
        *(c for c in files.columns if c != "text"),
        F.coalesce("_own.licence", "_up.given.licence").alias("licence"),
        F.coalesce("_own.similarity", "_up.given.similarity").alias("similarity"),
        F.when(mine, F.col("path")).otherwise(F.col("_up.above")).alias("found_in"),
    )
