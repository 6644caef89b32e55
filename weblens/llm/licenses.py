"""Licence notices in texts: a paragraph classifier, an unknown class, and a comparison with known notices.

A paragraph is a line of a text. Its features are the words and word pairs that
occur in the known notices; multinomial logistic regression over these sparse
features names the licence family. The class ``unknown`` is trained on sentences that
speak of licences without granting one. A second, one-variable regression turns
the classifier's score into the probability that its answer is right. It is fitted
on notices in surroundings that the first has not seen, many of them cut off after
a few words, so that some can't be told apart. A prediction is confirmed if most of the
word pairs of one notice of the family stand in the paragraph.

Only paragraphs with the name of a licence family or a customary phrase are scored. Scoring and training use DataFrame functions and Spark ML alone. The
training sentences are built from the notices below and do not depend on the
documents.

Null and empty texts have no paragraphs. Repeated rows are reported repeatedly.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weblens.sources.tables import read_table

UNKNOWN = "unknown"

#: Names of each licence family.
NAMES = {
    "Apache-2.0": ["Apache License, Version 2.0", "Apache 2.0 license", "Apache 2.0"],
    "MIT": ["MIT License", "MIT"],
    "GPL": ["GNU General Public License, version 3", "GPL version 3 license", "GNU GPL v2 license"],
    "LGPL": ["GNU Lesser General Public License, version 2.1", "LGPL version 3 license"],
    "AGPL": ["GNU Affero General Public License, version 3", "AGPL version 3 license"],
    "BSD": ["BSD 3-Clause License", "BSD license"],
    "MPL-2.0": ["Mozilla Public License, v. 2.0", "MPL 2.0 license", "MPL 2.0"],
    "CC-BY": ["CC BY 4.0 license", "CC BY 4.0", "Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA": [
        "CC BY-SA 4.0 license",
        "CC BY-SA 4.0",
        "Creative Commons Attribution-ShareAlike 4.0 International License",
    ],
    "CC-BY-NC": [
        "CC BY-NC 4.0 license",
        "CC BY-NC 4.0",
        "Creative Commons Attribution-NonCommercial 4.0 International License",
    ],
    "CC0": ["CC0 1.0 license"],
}
#: Phrases that put a work under a licence.
GRANTS = [
    "Licensed under {}.",
    "Released under the {}.",
    "Distributed under the {}.",
    "This work is licensed under a {}.",
    "Covered by the {}.",
    "Code: {}",
]

#: Customary notices that do not follow these phrases.
OWN_NOTICES = {
    "MIT": ["Permission is hereby granted, free of charge, to any person obtaining a copy of this software"],
    "GPL": [
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation"
    ],
    "BSD": ["Redistribution and use in source and binary forms, with or without modification, are permitted"],
    "CC0": ["The author has waived all copyright and related rights to this work."],
    "public-domain": ["This work is in the public domain.", "Dedicated to the public domain.", "Public domain."],
    "proprietary": ["All rights reserved.", "Copyright. All rights reserved."],
}
NOTICES = {
    family: [grant.format(name) for name in NAMES.get(family, []) for grant in GRANTS] + OWN_NOTICES.get(family, [])
    for family in [*NAMES, "public-domain", "proprietary"]
}

#: Sentences with key words that grant nothing.
NO_NOTICES = [
    "You need a driving license to rent a car.",
    "The license of the restaurant was renewed by the city.",
    "The court ruled that the copyright had been infringed.",
    "Her licence to practise was granted in spring.",
    "The apache helicopter was released to the press.",
    "He studied at MIT before the software was released.",
    "The general public was permitted to enter the house.",
    "Permission to build was refused by the council.",
    "The version of the story was released under pressure.",
    "The lawyers discussed license fees and redistribution of profits.",
    "A source said that the terms were subject to change.",
    "The commons were open to any person free of charge.",
    "Which license should I choose for my project?",
    "The new license terms were criticised by users.",
]

#: Names of all families and customary phrases. MIT counts in capitals only, as "mit" is a common German word.
KEY_WORDS = (
    r"\bMIT\b|(?i:licen[cs]|copyright|copyleft|\(c\)|©|rights reserved|\b[al]?gpl|\bgnu\b|general public|free software|"
    r"\bapache\b|\bbsd\b|\bmpl\b|mozilla public|creative[ -]commons|\bcc[ -]?(?:0|zero|by)\b|public[ -]domain|"
    r"waived all|permission is hereby granted|redistribut)"
)

#: Surroundings of training sentences. The second half is left for calibration.
_FRAMES = [
    "{}",
    "Copyright 2021 The authors. {}",
    "{} See the file for details.",
    "Note: {}",
    "About this page. {}",
    "{} Thank you for reading.",
    "(c) 2019 Example Ltd. {}",
    "Terms: {} Last changed in May.",
]
#: Words left of the notices that are cut off for calibration.
_CUT_WORDS = (3, 5)
LEAST_CONFIDENCE = 0.5
LEAST_OVERLAP = 0.6


def terms(paragraph: Column) -> Column:
    """Distinct words and pairs of neighbouring words of a paragraph."""
    words = F.filter(F.split(F.lower(paragraph), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    pairs = F.zip_with(words, F.slice(words, 2, F.size(words)), lambda a, b: F.concat_ws(" ", a, b))
    return F.array_distinct(F.concat(words, F.filter(pairs, lambda p: F.contains(p, F.lit(" ")))))


def _training_rows(spark: SparkSession, frames: list[str], cut_words: tuple[int, ...] = ()) -> DataFrame:
    sentences = [(family, text) for family, texts in NOTICES.items() for text in texts]
    sentences += [(family, " ".join(text.split()[:n])) for family, text in sentences for n in cut_words]
    sentences += [(UNKNOWN, text) for text in NO_NOTICES]
    rows = [(family, frame.format(text)) for family, text in sentences for frame in frames]
    rows += [(UNKNOWN, frame.format("")) for frame in frames]
    families = F.array(*(F.lit(f) for f in [UNKNOWN, *NOTICES]))
    label = (F.array_position(families, F.col("family")) - 1).cast("double")
    return spark.createDataFrame(rows, "family string, text string").select(
        "family", label.alias("label"), terms(F.col("text")).alias("terms")
    )


class LicenseClassifier:
    """A fitted classifier with its calibration."""

    def __init__(self, spark: SparkSession):
        half = len(_FRAMES) // 2
        notices = [text for texts in NOTICES.values() for text in texts]
        known = spark.createDataFrame([(t,) for t in notices], "text string").select(F.explode(terms(F.col("text"))))
        vocabulary = sorted({row[0] for row in known.collect()})
        vectors = CountVectorizerModel.from_vocabulary(vocabulary, "terms", "features", binary=True)
        regression = LogisticRegression(family="multinomial", regParam=0.01, probabilityCol="scores")
        self.families = [UNKNOWN, *NOTICES]
        self.model = PipelineModel([vectors, regression.fit(vectors.transform(_training_rows(spark, _FRAMES[:half])))])
        held_out = self._scored(_training_rows(spark, _FRAMES[half:], _CUT_WORDS))
        held_out = held_out.withColumn("right", (F.col("label") == F.col("prediction")).cast("double"))
        self._score = VectorAssembler(inputCols=["score"], outputCol="score_vector")
        self.calibration = LogisticRegression(
            featuresCol="score_vector",
            labelCol="right",
            probabilityCol="calibrated",
            predictionCol="is_right",
            rawPredictionCol="odds",
        ).fit(self._score.transform(held_out))

    def _scored(self, rows: DataFrame) -> DataFrame:
        likely = F.least(F.array_max(vector_to_array("scores")), F.lit(1 - 1e-9))
        return self.model.transform(rows).withColumn("score", F.ln(likely / (1 - likely)))

    def classify(self, rows: DataFrame) -> DataFrame:
        """``rows`` with ``terms`` as a column ``row``, with ``family`` and ``confidence``."""
        packed = rows.select(F.struct("*").alias("row"), "terms")
        answered = self.calibration.transform(self._score.transform(self._scored(packed)))
        confidence = vector_to_array("calibrated")[1]
        families = F.array(*(F.lit(f) for f in self.families))
        family = F.when(confidence >= LEAST_CONFIDENCE, families[F.col("prediction").cast("int")]).otherwise(UNKNOWN)
        return answered.select("row", family.alias("family"), confidence.alias("confidence"))


def notice_overlap(family: Column, found: Column) -> Column:
    """Largest share of the terms of one notice of ``family`` that are among ``found``; 0 for other families."""

    def of(texts: list[str]) -> Column:
        shares = []
        for text in texts:
            wanted = terms(F.lit(text))
            shares.append(F.size(F.array_intersect(wanted, found)) / F.size(wanted))
        return F.array_max(F.array(*shares))

    cases = reduce(lambda chain, name: chain.when(family == name, of(NOTICES[name])), NOTICES, F)
    return cases.otherwise(0.0)


def find_licenses(documents: DataFrame) -> DataFrame:
    """Every paragraph of ``documents`` (doc_id, text) that speaks of licences, with its family."""
    paragraphs = documents.where(F.col("text").rlike(KEY_WORDS)).select(
        "doc_id", F.posexplode(F.split("text", "\n")).alias("paragraph", "text")
    )
    spoken = paragraphs.where(F.col("text").rlike(KEY_WORDS)).withColumn("terms", terms(F.col("text")))
    classified = LicenseClassifier(documents.sparkSession).classify(spoken)
    overlap = notice_overlap(F.col("family"), F.col("row.terms"))
    return classified.select(
        "row.doc_id",
        "row.paragraph",
        "family",
        "confidence",
        overlap.alias("notice_overlap"),
        (overlap >= LEAST_OVERLAP).alias("confirmed"),
        "row.text",
    )


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices in all documents."""
    return find_licenses(read_table(spark, tables_dir, "documents"))
