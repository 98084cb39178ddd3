"""Find licence statements with a paragraph classifier, in DataFrame operations only.

A logistic regression over hashed words and word pairs tells the licence
families and everything else apart. It is trained on the statements below in many
wordings and on the texts of licences, against other paragraphs that speak of rights
and against all paragraphs of the corpus that it has to judge and that state no licence. Its probability must pass a limit calibrated on
those, and the paragraph must share most words with a statement or text of the
predicted family.
"""

from __future__ import annotations

import math
import re
from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterlake.llm.storage import stored

OTHER = "unknown"
#: Names by which the families are called in licence statements.
NAMES = {
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache-2.0"],
    "MIT": ["MIT License", "MIT licence", "Expat License"],
    "BSD": ["BSD License", "BSD 3-Clause License", "BSD-2-Clause", "Simplified BSD License"],
    "GPL": ["GNU General Public License, version 3", "GNU General Public License version 2 or later", "GNU GPL v3",
            "GPL-3.0-or-later", "GNU General Public License"],
    "LGPL": ["GNU Lesser General Public License, version 2.1", "GNU LGPL v3"],
    "AGPL": ["GNU Affero General Public License, version 3", "GNU AGPL v3"],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "MPL 2.0"],
    "CC-BY": ["CC BY 4.0", "Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA": ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 License"],
    "CC-BY-NC": ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 License"],
    "CC0": ["CC0 1.0", "Creative Commons Zero, public domain dedication"],
}
#: Paragraphs by which the licences themselves and their file headers are known.
TEXTS = {
    "Apache-2.0": [
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance '
        "with the License.",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        'Unless required by applicable law or agreed to in writing, software distributed under the License is distributed '
        'on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.'],
    "MIT": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without limitation '
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and "
        "to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of "
        "the Software."],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met:",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the following "
        "disclaimer.",
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
        "following disclaimer in the documentation and/or other materials provided with the distribution."],
    "GPL": [
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any "
        "later version."],
    "LGPL": [
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General "
        "Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your "
        "option) any later version."],
    "AGPL": [
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) "
        "any later version."],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."],
}
#: Wordings of a statement around the name.
WORDINGS = ["Licensed under {}.", "Released under the {}.", "This work is licensed under the {}.",
            "Distributed under the terms of the {}.", "This file is available under {}", "SPDX-License-Identifier: {}",
            "You may use this software under the {}; see the licence for details.", "License: {}",
            "Permission is granted to copy and distribute this document under the {}."]
#: Paragraphs that speak of licences and rights without stating a family.
OTHER_TEXTS = ["His driving licence was taken away.", "All rights reserved.", "Copyright 2020 by the authors.",
               "The company sold its mobile licences to a public bank.", "The licence fee rises in version 3 of the plan.",
               "A general term of the public contract.", "She works for the city under a new commission.",
               "Apply for a fishing license at the town hall.", "This work is released today.", "See the terms and details.",
               "The museum distributed maps of the Apache territory.", "The MIT professor gave a lecture on work."]
#: Paragraphs with one of these, in lower case, are reported even where they state no known licence.
MARKS = ["licen", "spdx", "gpl", "cc by", "cc-by", "cc0", "creative commons", "public domain", "under the terms"]
FEATURES = 1 << 14
STEPS = 1_000_000  # of a probability, in which they are counted to find the limit
#: Line breaks inside a paragraph, with comment signs after them: the next line starts with a small letter, bracket or
#: quote, or the line before is long and ends no sentence.
WRAPS = (r"""[ \t\r]*\n[ \t]*(?:[*#/;%-]+[ \t]+)?(?=[\p{Ll}("])"""
         r"""|(?<=[^\n]{30})(?<![.!?:;\s])[ \t\r]*\n[ \t]*(?:[*#/;%-]+[ \t]+)?(?=\S)""")


def words_of(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}.-]+|\.(?!\p{N})"), lambda w: w != "")


def _features(rows: DataFrame) -> DataFrame:
    """Words and word pairs of ``text`` as a sparse vector."""
    pairs = F.zip_with("words", F.slice("words", 2, F.greatest(F.size("words") - 1, F.lit(0))),
                       lambda a, b: F.concat_ws(" ", a, b))
    grams = rows.withColumn("words", words_of(F.col("text"))).withColumn("grams", F.concat("words", pairs))
    return HashingTF(numFeatures=FEATURES, binary=True, inputCol="grams", outputCol="features").transform(grams)


def _statements(spark: SparkSession) -> DataFrame:
    rows = [(wording.format(name), family) for family, names in NAMES.items() for name in names for wording in WORDINGS]
    rows += [(text, family) for family, texts in TEXTS.items() for text in texts for _ in range(3)]
    return spark.createDataFrame(rows + [(text, OTHER) for text in OTHER_TEXTS], "text string, family string")


def words_needed(shared: float) -> list[str]:
    """Words of which every paragraph has one that shares the part ``shared`` of the words of any statement or text.

    Such a paragraph lacks few words of the statement, so it has one of any set that is larger than those few. Long
    words are taken, as they are rare elsewhere, and the same ones for many statements.
    """
    needed: set[str] = set()
    for text in [text for known in (NAMES, TEXTS) for texts in known.values() for text in texts]:
        words = set(re.split(r"[^\w.-]+|\.(?!\d)", text.lower())) - {""}
        lacking = len(words) - math.ceil(shared * len(words) - 1e-9)
        needed.update(sorted(words, key=lambda w: (w not in needed, -len(w), w))[:lacking + 1])
    return sorted(needed)


def _has_any(text: Column, parts: list[str]) -> Column:
    return reduce(lambda a, b: a | b, [F.lower(text).contains(part) for part in parts])


def _speaks_of_licences(text: Column) -> Column:
    return _has_any(text, MARKS)


def _paragraphs(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", F.posexplode(F.split(F.regexp_replace("text", WRAPS, " "), "\n")).alias("paragraph", "text"))


def scan_licences(docs: DataFrame, corpus_weight: float = 500, false_alarms: float = 0.005, shared: float = 0.7) -> DataFrame:
    """Every paragraph of ``docs(doc_id, text)`` that speaks of a licence, with its family or ``unknown``.

    Returns ``doc_id``, ``paragraph`` (from 0), ``text``, ``family``, ``probability`` and ``template_share``, the
    part of the words of the closest statement of that family that the paragraph has. Paragraphs are lines, those
    wrapped inside a sentence joined. Families other than the classifier's prediction are not considered.

    The classifier judges every paragraph that can share enough words with a statement; no other could be confirmed.
    Those of them that speak of no licence and share too few words with every statement are examples of ``unknown``
    in training. All are used; together they count as ``corpus_weight`` examples at most. The probability limit is
    the one that ``false_alarms`` of all examples of ``unknown`` pass. Null and empty texts and empty tables have no
    paragraphs.
    Rows are treated one by one, so repeated rows are found as often, and other columns are ignored.
    """
    parts = [*words_needed(shared), *MARKS]
    parts = sorted({part for part in parts if not any(other != part and other in part for other in parts)})
    able = stored(_paragraphs(docs.where(_has_any(F.col("text"), parts))).where(_has_any(F.col("text"), parts)))

    templates = {family: F.array(*[words_of(F.lit(text)) for text in names + TEXTS.get(family, [])])
                 for family, names in NAMES.items()}

    def share(known: Column) -> Column:
        return F.array_max(F.transform(known, lambda t: F.size(F.array_intersect(t, "words")) / F.size(F.array_distinct(t))))

    plain = able.where(~_speaks_of_licences(F.col("text"))).withColumn("words", words_of(F.col("text"))) \
        .where(share(F.concat(*templates.values())) < shared).select("text", F.lit(OTHER).alias("family"))
    weight = min(1.0, corpus_weight / max(1, plain.count()))
    families = [OTHER, *NAMES]
    label = F.array_position(F.array(*map(F.lit, families)), F.col("family")).cast("double") - 1
    examples = _statements(docs.sparkSession).withColumn("weight", F.lit(1.0)).union(plain.withColumn("weight", F.lit(weight)))
    known = _features(examples).withColumn("label", label).cache()
    model = LogisticRegression(regParam=0.002, elasticNetParam=0.2, maxIter=60, family="multinomial", weightCol="weight").fit(known)

    def predicted(rows: DataFrame) -> DataFrame:
        each = vector_to_array("probability")
        best = F.array_max(F.slice(each, 2, len(NAMES)))
        return model.transform(_features(rows)).withColumn("chance", best) \
            .withColumn("guess", F.element_at(F.array(*map(F.lit, families)), F.array_position(each, best).cast("int")))

    # Probabilities are counted in steps, so that no task holds them all.
    limit = predicted(known.where(F.col("family") == OTHER).select("text")) \
        .groupBy((F.ceil(F.col("chance") * STEPS) / STEPS).alias("chance")).count() \
        .agg(F.percentile("chance", 1 - false_alarms, F.col("count"))).first()[0]
    known.unpersist()
    likely = F.col("chance") > F.lit(limit)
    of_guess = F.element_at(F.create_map(*[x for family, known in templates.items() for x in (F.lit(family), known)]), F.col("guess"))
    return predicted(able).where(likely | _speaks_of_licences(F.col("text"))) \
        .withColumn("template_share", share(of_guess)) \
        .where((F.col("template_share") >= shared) | _speaks_of_licences(F.col("text"))) \
        .select("doc_id", "paragraph", "text",
                F.when(likely & (F.col("template_share") >= shared), F.col("guess")).otherwise(OTHER).alias("family"),
                F.col("chance").alias("probability"), "template_share")
