"""Find licence statements with a trained paragraph classifier.

A logistic regression over hashed word n-grams assigns a paragraph to a licence
family. Its confidence threshold is calibrated on held-out examples so that
other text about licences stays unknown, and a prediction counts only if the
paragraph holds most of one of the family's template sentences. Training and
scoring run in the JVM.
"""

from __future__ import annotations

import re

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from linkledger.sources.tables import read_table

# Customary sentences by which texts declare their licence, by family.
TEMPLATES = {
    "apache": ["Licensed under the Apache License, Version 2.0",
               "This file is released under the terms of the Apache License 2.0"],
    "mit": ["Released under the MIT License", "Licensed under the MIT license",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"],
    "gpl": ["This work is licensed under the GNU General Public License, version 3",
            "under the terms of the GNU General Public License as published by the Free Software Foundation",
            "Licensed under the GPL"],
    "lgpl": ["Licensed under the GNU Lesser General Public License",
             "under the terms of the GNU Lesser General Public License"],
    "bsd": ["Licensed under the BSD 3-Clause License", "Released under the BSD license",
            "Redistribution and use in source and binary forms, with or without modification, are permitted"],
    "mpl": ["This Source Code Form is subject to the terms of the Mozilla Public License, version 2.0",
            "Licensed under the Mozilla Public License"],
    "cc": ["Licensed under CC BY-NC 4.0", "Licensed under CC BY-SA 4.0", "Licensed under CC BY 4.0",
           "This work is licensed under a Creative Commons Attribution 4.0 International License"],
    "public_domain": ["This work is dedicated to the public domain", "Released under the CC0 public domain dedication"],
    "proprietary": ["All rights reserved",
                    "All rights reserved. Unauthorized copying of this file is strictly prohibited",
                    "This material is proprietary and confidential and may not be copied without a license"],
}
# Sentences that use the same words without declaring a licence.
OTHER = ["She renewed her driving license at the town hall", "The bar lost its license to serve alcohol",
         "Copyright law was the subject of the lecture", "A fishing license is required at the lake",
         "The license plate of the car was stolen", "They discussed whether software licenses are fair",
         "The public library is free of charge", "The committee released a new version of the report",
         "He was licensed to practice medicine in two states", "Which license should I choose for my project",
         "The general public was not permitted to enter", "The license agreement between the two firms expired",
         "They fought for equal rights of all citizens", "All rights and duties pass to the heirs",
         "All seats in the first row are reserved"]
# A paragraph with one of these words speaks of licences, declared or not.
TOPIC = r"(?i)licen[cs]e|permi(tted|ssion)|copying|public domain"
# Words of the templates that many other texts hold too.
COMMON = {"a", "all", "and", "any", "are", "as", "be", "by", "file", "form", "free", "general", "in", "is", "may",
          "not", "of", "or", "person", "public", "source", "terms", "the", "this", "to", "under", "use", "with",
          "without", "work"}
DIMENSIONS = 1 << 12
VARIANTS = 6              # words cut from either end of an example sentence, at most
CONFIRMED = 0.6           # share of a template's n-grams that a paragraph must hold


def _grams(text: Column) -> Column:
    """Distinct single words and word pairs, in lower case."""
    words = F.array_remove(F.split(F.regexp_replace(F.lower(text), r"[^a-z0-9.-]+|\.(?=\s|$)", " "), " +"), "")
    pairs = F.zip_with(words, F.slice(words, 2, F.greatest(F.size(words), F.lit(1))),
                       lambda a, b: F.concat_ws(" ", a, b))
    return F.array_distinct(F.concat(words, F.filter(pairs, lambda p: p.contains(" "))))


def _examples(spark: SparkSession) -> DataFrame:
    """Labelled example sentences, whole and with words cut from their ends."""
    rows = [(family, text) for family, texts in TEMPLATES.items() for text in texts]
    rows += [("unknown", text) for text in OTHER]
    families = ["unknown", *TEMPLATES]
    labels = F.array_position(F.array(*map(F.lit, families)), F.col("family")) - 1
    cut = F.explode(F.sequence(F.lit(0), F.lit(VARIANTS * VARIANTS - 1)))
    size = F.size("words") - F.floor(F.col("cut") / VARIANTS) - F.col("cut") % VARIANTS
    return (spark.createDataFrame(rows, "family string, text string").coalesce(1)
            .select("family", labels.cast("double").alias("label"), F.split("text", " ").alias("words"),
                    cut.alias("cut"))
            .withColumn("size", size.cast("int")).filter(F.col("size") >= F.greatest(
                F.least(F.lit(4), F.size("words")), F.ceil(F.size("words") * 0.6)))
            .withColumn("text", F.array_join(F.slice("words", (F.col("cut") % VARIANTS + 1).cast("int"),
                                                     F.col("size")), " "))
            .select("family", "label", "cut", _grams(F.col("text")).alias("grams")))


def _needed_words(templates: list[list[str]]) -> str:
    """Pattern of lower-case words of which every confirmed paragraph has one.

    ``templates`` holds the n-grams of each template. Words are taken from it,
    rare ones first, until the n-grams without them are too few to confirm a
    paragraph.
    """
    needed = set()
    for known in templates:
        rest = known
        for word in sorted((g for g in known if " " not in g), key=lambda w: (w in COMMON, -len(w), w)):
            if len(rest) / len(known) < CONFIRMED:
                break
            needed.add(word)
            rest = [g for g in rest if word not in g.split(" ")]
    return rf"(?<![a-z0-9.-])({'|'.join(map(re.escape, sorted(needed)))})(?![a-z0-9-])"


def train(spark: SparkSession):
    """The fitted model and its threshold: the confidence that no held-out
    sentence of the unknown class reaches, one half at least."""
    hashed = HashingTF(inputCol="grams", outputCol="features", numFeatures=DIMENSIONS, binary=True)
    examples = hashed.transform(_examples(spark)).cache()
    held_out = (F.col("cut") % 5) == 3
    model = LogisticRegression(maxIter=40, regParam=0.002, elasticNetParam=0.5,
                               family="multinomial").fit(examples.filter(~held_out))
    confidence = F.array_max(F.slice(vector_to_array("probability"), 2, len(TEMPLATES)))
    top = (model.transform(examples.filter(held_out & (F.col("label") == 0)))
           .agg(F.max(confidence)).first()[0])
    examples.unpersist()
    return model, max(0.5, top or 0.0)


def license_statements(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licence families that each document declares.

    Returns one row per input row: ``doc_id``, ``licenses`` (sorted distinct
    families), ``n_statements`` (paragraphs that declare one) and ``n_unknown``
    (paragraphs that speak of licences without declaring a known one). A
    paragraph is a line. Null and empty texts declare nothing. Ids may be null
    or repeat; other columns are ignored.
    """
    spark = docs.sparkSession
    model, threshold = train(spark)
    hashed = HashingTF(inputCol="grams", outputCol="features", numFeatures=DIMENSIONS, binary=True)
    keyed = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text")) \
        .withColumn("row", F.xxhash64("doc_id", "text"))
    templates = (spark.createDataFrame([(f, t) for f, texts in TEMPLATES.items() for t in texts],
                                       "family string, template string")
                 .select("family", _grams(F.col("template")).alias("known")))
    needed = _needed_words([r.known for r in templates.collect()])
    relevant = lambda text: F.col(text).rlike(TOPIC) | F.lower(text).rlike(needed)
    paragraphs = (keyed.filter(relevant("text"))
                  .select("row", F.posexplode(F.split("text", "\n")).alias("at", "line"))
                  .filter(relevant("line")).dropDuplicates(["row", "at"])
                  .withColumn("topic", F.col("line").rlike(TOPIC))
                  .withColumn("grams", _grams(F.col("line"))))
    families = F.array(*map(F.lit, ["unknown", *TEMPLATES]))
    judged = (model.transform(hashed.transform(paragraphs))
              .withColumn("family", F.when(F.array_max(vector_to_array("probability")) > threshold,
                                           F.get(families, F.col("prediction").cast("int")))))
    share = F.size(F.array_intersect("grams", "known")) / F.size("known")
    confirmed = (judged.select("row", "at", "topic", "grams", "family").join(F.broadcast(templates), "family", "left")
                 .groupBy("row", "at", "topic").agg(F.max(F.when(share >= CONFIRMED, F.col("family"))).alias("sure")))
    found = (confirmed.groupBy("row")
             .agg(F.array_sort(F.collect_set("sure")).alias("licenses"), F.count("sure").alias("n_statements"),
                  F.count(F.when(F.col("sure").isNull() & F.col("topic"), 1)).alias("n_unknown")))
    none = F.lit(0).cast("long")
    return (keyed.select("doc_id", "row").join(found, "row", "left")
            .select("doc_id", F.coalesce("licenses", F.array().cast("array<string>")).alias("licenses"),
                    F.coalesce("n_statements", none).alias("n_statements"),
                    F.coalesce("n_unknown", none).alias("n_unknown")))


def license_report(spark: SparkSession, root: str) -> DataFrame:
    """Licence statements in all texts of the ``documents`` table."""
    return license_statements(read_table(spark, root, "documents"))
