"""Licence notices in documents, found by a trained paragraph classifier.

Lines that go on in the next one are joined, so that a wrapped notice is one paragraph. A
paragraph that has a general licence word, or a term that the examples of only one licence
family have, is described by its words and word pairs; a multinomial logistic regression,
trained on notices built from the templates and texts below and on other sentences, gives
each licence family a probability. A notice whose best family stays below a level is reported as
`unknown`; the level is the one that best parts held-out notices of the known families from notices
of other licences. The share of a whole notice's word pairs that the paragraph repeats then confirms
the prediction or leaves it unconfirmed, so naming a licence is not enough.

The texts are searched once. Equal paragraphs are classified once, however many documents have them. A null or empty text
has no paragraph. Rows that repeat an id and text are reported as often as they occur; other
columns are not read.
"""

from __future__ import annotations

import json
import re
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickseg.session import ensure_checkpoint_dir

# the licences of each family as notices name them
NAMES = {
    "mit": ["the MIT License", "the MIT license (MIT)", "MIT"],
    "apache": ["the Apache License, Version 2.0", "Apache License 2.0", "Apache-2.0"],
    "gpl": ["the GNU General Public License, version 3", "the GNU General Public License, version 2 or later", "GPL-3.0", "GPLv2", "GPLv3"],
    "lgpl": ["the GNU Lesser General Public License, version 2.1", "LGPL-3.0", "LGPLv2.1"],
    "agpl": ["the GNU Affero General Public License, version 3", "AGPL-3.0"],
    "bsd": ["the BSD 3-Clause License", "the BSD license", "BSD-2-Clause"],
    "mpl": ["the Mozilla Public License, version 2.0", "MPL-2.0"],
    "cc-by": ["CC BY 4.0", "the Creative Commons Attribution 4.0 International License", "CC-BY-4.0"],
    "cc-by-sa": ["CC BY-SA 4.0", "the Creative Commons Attribution-ShareAlike 4.0 License", "CC-BY-SA-3.0"],
    "cc-by-nc": ["CC BY-NC 4.0", "the Creative Commons Attribution-NonCommercial 4.0 License", "CC BY-NC-SA 4.0"],
    "isc": ["the ISC License", "the ISC license (ISC)", "ISC"],
    "public-domain": ["CC0 1.0", "the Unlicense", "the public domain", "the CC0 Public Domain Dedication"],
}
# how notices introduce a licence
TEMPLATES = [
    "Licensed under {}.", "Released under {}.", "This work is licensed under {}.", "Distributed under {}.",
    "This program is free software; you can redistribute it under the terms of {}.", "Published under {}",
    "Available under {}. See the LICENSE file.", "SPDX-License-Identifier: {}", "License: {}",
    "The text of this page is made available under {}; additional terms may apply.",
]
# the same in German, French and Spanish, with the licences' short names
SHORT_NAMES = {
    "mit": ["MIT"], "apache": ["Apache 2.0", "Apache"], "gpl": ["GPL", "GPLv3", "GNU GPL"], "lgpl": ["LGPL"], "agpl": ["AGPL"],
    "bsd": ["BSD"], "mpl": ["MPL 2.0"], "cc-by": ["CC BY 4.0"], "cc-by-sa": ["CC BY-SA 4.0"], "cc-by-nc": ["CC BY-NC 4.0"], "isc": ["ISC"],
}
FOREIGN_TEMPLATES = [
    "Lizenziert unter der {}-Lizenz.", "Veröffentlicht unter der {}-Lizenz.", "Dieses Werk steht unter der Lizenz {}.",
    "Publié sous licence {}.", "Distribué sous la licence {}.", "Publicado bajo la licencia {}.", "Distribuido bajo licencia {}.",
]
# licences of no family above, to learn from which probability on a family is to be believed
OTHER_LICENCES = [
    "the Eclipse Public License, version 2.0", "the Boost Software License 1.0", "the zlib License", "the Artistic License 2.0",
    "the European Union Public Licence, version 1.2", "the SIL Open Font License, version 1.1", "the Open Database License",
    "the Microsoft Public License", "the Academic Free License, version 3.0", "the Python Software Foundation License",
]
# how the licences' own texts and standard headers begin
TEXTS = {
    "mit": ["Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
            "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."],
    "bsd": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
            "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
            "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer"],
    "isc": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
            "provided that the above copyright notice and this permission notice appear in all copies.",
            "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted"],
    "apache": ["Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."],
    "gpl": ["This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License "
            "as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."],
    "lgpl": ["This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License "
             "as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version."],
    "agpl": ["This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License "
             "as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."],
    "mpl": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "public-domain": ["This is free and unencumbered software released into the public domain."],
}
# notices that keep all rights
RESERVED = [
    "All rights reserved.", "Copyright 2021 Example Ltd. All rights reserved.", "(c) 2019 The authors. All rights reserved.",
    "Copyright. All rights reserved. No part may be reproduced without permission.", "All rights reserved by the publisher.",
]
# sentences that mention licences without granting one
MENTIONS = [
    "He lost his driving licence after the accident.", "The license plate was covered in mud.", "A fishing license costs ten dollars.",
    "The bank was granted a licence to operate.", "You need a licence to sell alcohol here.", "The software license fee is due in May.",
    "Her poetic license annoyed the critics.", "The board may revoke the license of a doctor.", "They argued about copyright law for hours.",
    "The court ruled on the copyright claim.", "Which license should I choose for my project?", "We compared the license terms of both vendors.",
    "The licensed electrician arrived late.", "She is licensed to practise medicine in two states.", "An unlicensed taxi stopped at the corner.",
    "The patent was licensed to a rival company.", "MIT researchers built a robot.", "He studied physics at MIT.",
]
# sentences that speak of a licence by its name
TALK = [
    "{} is older than most others.", "The article compares {} with its rivals.", "Many people prefer {} to other licences.",
    "What does {} allow?", "Lawyers have written much about {}, says the author.", "The talk explained {} to students.",
    "{} was written long ago.", "They argued about {} for hours.",
]
# sentences on other matters, in words that notices have too
OTHERS = [
    "Sooner or later the public will hear of it.", "The public was not admitted to the general meeting.", "Version 2 of the plan is available to any person.",
    "The work of this page is to show the terms of the text.", "The apache helicopter landed in the field.", "The source of the river is in the north.",
    "It is a list of the conditions in the south and of the people who live there.", "You can see the file and the program in this library.",
    "Alle gehen mit.", "Er kommt mit der Bahn und mit dem Rad.", "The new software was released in May and is free.", "The book was published in 2004 by the foundation.",
]
WORD = r"([a-z0-9]+(?:[.+-][a-z0-9]+)*)"
WRAPPED_FROM = 40  # characters
NONE, UNKNOWN, ALL_RIGHTS = "none", "unknown", "all-rights-reserved"
# words of notices whatever their family, so that unknown licences are found too
CUES = r"(?i:licen[cs]e|lizenz|licencia|copyright|rights reserved|public domain|creative commons)|\b(?:CC0|CC[ -]BY|A?L?GPL|MPL-)"


def _table(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    """A small constant table."""
    return spark.range(1).select(F.inline(F.from_json(F.lit(json.dumps(rows)), f"array<struct<{schema}>>")))


def terms(text: Column) -> Column:
    """The different words and word pairs of a paragraph."""
    words = F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(1))
    pairs = F.zip_with(words, F.slice(words, 2, F.greatest(F.size(words) - 1, F.lit(0))),
                       lambda a, b: F.concat_ws(" ", a, b))
    return F.array_distinct(F.concat(words, F.filter(pairs, lambda p: F.contains(p, F.lit(" ")))))


def constant_terms(text: str) -> list[str]:
    """`terms` of a known text."""
    words = re.findall(WORD, text.lower())
    return list(dict.fromkeys(words + [f"{a} {b}" for a, b in zip(words, words[1:])]))


@dataclass
class Model:
    """Weights per term and class, and the probability from which a family is believed."""

    classes: list[str]
    intercepts: list[float]
    weights: dict[str, list[float]]
    level: float
    cues: str


def examples() -> list[dict]:
    rows = [{"family": family, "text": template.format(name)}
            for family, names in NAMES.items() for name in names for template in TEMPLATES]
    rows += [{"family": family, "text": template.format(name)}
             for family, names in SHORT_NAMES.items() for name in names for template in FOREIGN_TEMPLATES]
    rows += [{"family": NONE, "text": talk.format(name)} for names in NAMES.values() for name in names for talk in TALK]
    rows += [{"family": family, "text": text} for family, texts in TEXTS.items() for text in texts for _ in range(4)]
    rows += [{"family": ALL_RIGHTS, "text": text} for text in RESERVED for _ in range(4)]
    rows += [{"family": NONE, "text": text} for text in MENTIONS + OTHERS for _ in range(2)]
    return [row | {"held": i % 5 == 4} for i, row in enumerate(rows)]


def family_cues(families: dict[str, set[str]]) -> str:
    """A pattern, for text in lower case, of the terms that only one licence family has.

    Single plain words, and pairs of words as short as "and this", say too little.
    """
    after: dict[str, set[str]] = {}
    for term, own in families.items():
        if len(own) == 1 and not own & {NONE, ALL_RIGHTS} and re.search("[^a-z]", term) and len(max(term.split(), key=len)) > 4:
            first, _, second = term.partition(" ")
            after.setdefault(first, set()).add(second)
    letters: dict[str, list[str]] = {}  # few choices at each place keep the search fast
    for first, seconds in sorted(after.items()):
        rest = "" if "" in seconds else f"[^a-z0-9]+(?:{'|'.join(map(re.escape, sorted(seconds)))})"
        letters.setdefault(first[0], []).append(re.escape(first[1:]) + rest)
    return "|".join(f"{letter}(?:{'|'.join(rests)})" for letter, rests in letters.items())


def believed_from(known: list[float], strange: list[float]) -> float:
    """The level that the largest share of `known` reaches and of `strange` does not."""
    right = lambda level: sum(p >= level for p in known) / len(known) + sum(p < level for p in strange) / max(len(strange), 1)
    return max(sorted(known), key=right)


def fit(spark: SparkSession) -> Model:
    """Trains on four fifths of the examples; takes the level of belief from the rest and from notices of other licences."""
    rows = examples()
    classes = sorted({row["family"] for row in rows})
    rows = [row | {"label": float(classes.index(row["family"]))} for row in rows]
    table = (_table(spark, rows, "family: string, text: string, held: boolean, label: double")
             .withColumn("terms", terms(F.col("text"))).coalesce(1).cache())
    vocabulary = CountVectorizer(inputCol="terms", outputCol="features", binary=True).fit(table)
    learned = LogisticRegression(regParam=0.002, family="multinomial", maxIter=60).fit(
        vocabulary.transform(table.where("NOT held")))
    weights = learned.coefficientMatrix.toArray()
    families = table.select("family", F.explode("terms").alias("term")).groupBy("term").agg(F.collect_set("family").alias("families"))
    own = family_cues({r["term"]: set(r["families"]) for r in families.collect()})
    model = Model(classes, learned.interceptVector.toArray().tolist(),
                  {term: weights[:, i].tolist() for i, term in enumerate(vocabulary.vocabulary)}, 0.0,
                  rf"\b(?:{own})\b")
    strange = _table(spark, [{"family": UNKNOWN, "text": t.format(name)} for name in OTHER_LICENCES for t in TEMPLATES], "family: string, text: string")
    judged = classify(table.where("held").select("family", "text").union(strange).distinct().withColumnRenamed("text", "paragraph"), model)
    rows = judged.where((F.col("predicted") != NONE) & F.col("family").isin(UNKNOWN, F.col("predicted"))).select("family", "probability").collect()
    table.unpersist()
    model.level = believed_from([r["probability"] for r in rows if r["family"] != UNKNOWN],
                                [r["probability"] for r in rows if r["family"] == UNKNOWN])
    return model


def classify(paragraphs: DataFrame, model: Model) -> DataFrame:
    """`paragraphs` (different texts in column `paragraph`) with predicted, probability and similarity."""
    spark = paragraphs.sparkSession
    names = [f"w{i}" for i in range(len(model.classes))]
    weights = _table(spark, [{"term": t, "w": w} for t, w in model.weights.items()], "term: string, w: array<double>")
    others = [c for c in paragraphs.columns if c != "paragraph"]
    sums = (paragraphs.withColumn("term", F.explode_outer(terms(F.col("paragraph"))))
            .join(F.broadcast(weights), "term", "left")  # one row per term of the templates
            .groupBy("paragraph", *others)
            .agg(*[(F.coalesce(F.sum(F.col("w")[i]), F.lit(0.0)) + b).alias(n)
                   for i, (n, b) in enumerate(zip(names, model.intercepts))]))
    best = F.array_max(F.array(*[F.struct(F.col(n).alias("odds"), F.lit(c).alias("family"))
                                 for n, c in zip(names, model.classes)]))
    total = sum((F.exp(F.col(n) - F.col("best.odds")) for n in names), F.lit(0.0))
    judged = sums.select("paragraph", *others, best.alias("best"), *names)
    return (judged.withColumn("probability", 1 / total).withColumn("predicted", F.col("best.family"))
            .join(F.broadcast(_table(spark, notices(), "predicted: string, notices: array<array<string>>")), "predicted", "left")
            .select("paragraph", *others, "predicted", "probability",
                    _similarity(terms(F.col("paragraph")), F.col("notices")).alias("similarity")))


def notices() -> list[dict]:
    """The word pairs of every whole notice of each family."""
    whole: dict[str, list[str]] = {family: list(texts) for family, texts in TEXTS.items()} | {ALL_RIGHTS: ["All rights reserved"]}
    for names, templates in ((NAMES, TEMPLATES), (SHORT_NAMES, FOREIGN_TEMPLATES)):
        for family, own in names.items():
            whole.setdefault(family, []).extend(template.format(name) for name in own for template in templates)
    return [{"predicted": family, "notices": [[t for t in constant_terms(text) if " " in t] for text in texts]}
            for family, texts in whole.items()]


def _similarity(own: Column, known: Column) -> Column:
    """The largest share of the word pairs of a `known` notice that is among `own`."""
    shares = F.transform(known, lambda pairs: F.size(F.array_intersect(own, pairs)) / F.size(pairs))
    return F.coalesce(F.array_max(shares), F.lit(0.0))


def paragraphs(text: Column) -> Column:
    """The text's paragraphs, unwrapped, each with the number of its first line.

    A line goes on in the next one if it ends no sentence and either is long enough to have been
    wrapped or the next one begins in lower case. A line that opens a notice always begins a paragraph.
    """
    lines = F.split(text, "\n")
    opening = "|".join(re.escape(" ".join(t.format("").split()[:2])) for t in TEMPLATES)
    word = r"[\p{L}\p{N}]"

    def joined(line: Column, before: Column) -> Column:
        return F.coalesce(
            before.rlike(word) & line.rlike(word) & ~before.rlike(r"[.!?][\"')\]]*\s*$")
            & ((F.length(before) >= WRAPPED_FROM) | line.rlike(r"^[^\p{L}\p{N}]*\p{Ll}"))
            & ~line.rlike(rf"^[^\p{{L}}\p{{N}}]*(?:{opening})"), F.lit(False))

    before = F.concat(F.array(F.lit(None).cast("string")), F.slice(lines, 1, F.size(lines) - 1))
    begins = F.zip_with(lines, before, lambda line, last: ~joined(line, last))
    unwrapped = F.array_join(F.zip_with(lines, begins, lambda line, new: F.concat(F.when(new, "\n").otherwise(" "), line)), "")
    numbers = F.filter(F.transform(begins, lambda new, i: F.when(new, i)), lambda i: i.isNotNull())
    return F.arrays_zip(numbers.alias("line"), F.split(F.substr(unwrapped, F.lit(2)), "\n").alias("paragraph"))


def may_be_notice(text: Column, model: Model) -> Column:
    """Whether the text has a general licence word or a term of one licence family."""
    return text.rlike(CUES) | F.lower(text).rlike(model.cues)


def find_notices(docs: DataFrame, model: Model, confirmed_from: float = 0.8) -> DataFrame:
    """doc_id, line, paragraph, family, probability, similarity and confirmed for every licence notice."""
    ensure_checkpoint_dir(docs.sparkSession)
    found = (docs.where(may_be_notice(F.col("text"), model))
             .select("doc_id", F.inline(paragraphs(F.col("text"))).alias("line", "paragraph"))
             .where(may_be_notice(F.col("paragraph"), model)).checkpoint())  # so that the texts are searched once
    judged = classify(found.select("paragraph").distinct(), model).where(F.col("predicted") != NONE)
    family = F.when(F.col("probability") >= model.level, F.col("predicted")).otherwise(UNKNOWN)
    return (found.join(judged, "paragraph")
            .select("doc_id", "line", "paragraph", family.alias("family"), "probability", "similarity",
                    ((family != UNKNOWN) & (F.col("similarity") >= confirmed_from)).alias("confirmed")))
