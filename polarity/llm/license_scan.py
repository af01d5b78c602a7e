"""Find license phrases and notices in texts by diagonal voting.

The rolling word n-grams of all texts are joined to the positions at which a
template holds them.  Matches of one copy of a template lie on one diagonal
(word position minus template position), so counting votes per diagonal finds
copies; inserted or missing words move the rest of a copy to a neighbouring
diagonal, which is merged with it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from polarity.llm.words import PUNCTUATION, gram_hashes, word_hashes

#: Names of licenses and the label each one gives.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Sentences by which works state their license.
NOTICES = {
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
    "Public License as published by the Free Software Foundation": "gpl",
    "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance "
    "with the License": "apache",
    "This work is licensed under a Creative Commons Attribution 4.0 International License": "cc-by",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    "documentation files": "mit",
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
    "the following conditions are met": "bsd",
    "This Source Code Form is subject to the terms of the Mozilla Public License": "mpl",
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
    "hereby granted": "isc",
}

#: Words in the n-grams of phrases and of notices.
PHRASE_GRAM, NOTICE_GRAM = 2, 4

#: Diagonals of one notice at most this far apart are one copy.
MAX_SHIFT = 4

#: The share of a notice's n-grams that a copy holds at least.
MIN_SHARE = 0.5


def template_grams(spark: SparkSession, templates: dict[str, str], size: int, kind: str) -> DataFrame:
    """One row per distinct n-gram: ``({kind}, {kind}_at)``, the templates and places that hold it."""
    hashes, bounds = word_hashes(pa.array(list(templates)), PUNCTUATION)
    rows = []
    for number, label in enumerate(templates.values()):
        grams = gram_hashes(hashes[bounds[number]:bounds[number + 1]], size).view(np.int64).tolist()
        rows += [(gram, f"{kind}{number}", label, place, len(grams)) for place, gram in enumerate(grams)]
    schema = f"{kind} long, template string, label string, place int, grams int"
    return (spark.createDataFrame(rows, schema).groupBy(kind)
            .agg(F.collect_list(F.struct("template", "label", "place", "grams")).alias(f"{kind}_at")))


def license_spans(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES) -> DataFrame:
    """Every license phrase and notice in every text: one row per document.

    Returns ``(id, n_words, spans)``.  A span has its ``label``, whether it is a
    ``phrase`` or a notice, the positions of its first and last word (``start``,
    ``end``) and the ``share`` of the template it holds: all of a phrase, at
    least half of a notice.  Words are runs of ASCII letters, digits and
    non-ASCII characters, ASCII case ignored.  A null text counts as empty.
    Phrases have at least two words.
    """
    spark = documents.sparkSession
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                part = batch.slice(at, 200)
                hashes, bounds = word_hashes(part.column(1), PUNCTUATION)
                n = np.diff(bounds)
                text = np.repeat(np.arange(len(n)), n)
                place = np.arange(len(hashes)) - np.repeat(bounds[:-1], n)
                columns = []
                for size in (PHRASE_GRAM, NOTICE_GRAM):
                    gram = np.zeros(len(hashes), np.uint64)
                    found = gram_hashes(hashes, size)
                    gram[:len(found)] = found
                    # An n-gram that would reach into the next text is none.
                    columns.append(pa.array(gram.view(np.int64), mask=place + size > n[text]))
                yield pa.record_batch([part.column(0).take(pa.array(text)), pa.array(place.astype(np.int32)), *columns,
                                       pa.nulls(len(text), pa.int64())], ["id", "at", "phrase", "notice", "n_words"])
                none = [pa.nulls(len(n), t) for t in (pa.int32(), pa.int64(), pa.int64())]
                yield pa.record_batch([part.column(0), *none, pa.array(n)], ["id", "at", "phrase", "notice", "n_words"])

    # The template tables have a few hundred rows whatever the corpus is.
    found = (rows.mapInArrow(grams, "id long, at int, phrase long, notice long, n_words long")
             .join(F.broadcast(template_grams(spark, phrases, PHRASE_GRAM, "phrase")), "phrase", "left")
             .join(F.broadcast(template_grams(spark, notices, NOTICE_GRAM, "notice")), "notice", "left")
             .filter("n_words is not null or phrase_at is not null or notice_at is not null")
             .select("id", "at", "n_words", F.explode_outer(F.concat(
                 F.coalesce("phrase_at", F.array()), F.coalesce("notice_at", F.array()))).alias("hit"))
             .select("id", "at", "n_words", "hit.*")
             .repartition("id"))

    diagonals = (found.withColumn("diagonal", F.col("at") - F.col("place"))
                 .groupBy("id", "template", "label", "grams", "diagonal")
                 .agg(F.count("at").alias("votes"), F.min("at").alias("start"), F.max("at").alias("end"),
                      F.max("n_words").alias("n_words")))
    is_phrase = F.col("template").startswith("phrase")
    by_diagonal = Window.partitionBy("id", "template").orderBy("diagonal")
    apart = is_phrase | (F.col("diagonal") - F.lag("diagonal").over(by_diagonal) > MAX_SHIFT)
    copies = (diagonals.withColumn("apart", F.coalesce(apart, F.lit(False)).cast("int"))
              .withColumn("copy", F.sum("apart").over(by_diagonal))
              .groupBy("id", "template", "label", "grams", "copy")
              .agg(F.sum("votes").alias("votes"), F.min("start").alias("start"), F.max("end").alias("end"),
                   F.max("n_words").alias("n_words")))
    share = F.least(F.col("votes") / F.col("grams"), F.lit(1.0))
    last = F.col("end") + F.when(is_phrase, PHRASE_GRAM - 1).otherwise(NOTICE_GRAM - 1)
    # Votes count only if they stand about as close together as in the template.
    holds = F.when(is_phrase, F.col("votes") == F.col("grams")).otherwise(
        (share >= MIN_SHARE) & (last - F.col("start") <= 2 * (F.col("grams") + NOTICE_GRAM)))
    span = F.when(holds, F.struct("label", is_phrase.alias("phrase"), F.col("start").cast("long").alias("start"),
                                  last.cast("long").alias("end"), share.alias("share")))
    return (copies.withColumn("span", span).groupBy("id")
            .agg(F.max("n_words").alias("n_words"), F.array_sort(F.collect_list("span")).alias("spans"))
            .withColumnRenamed("id", id_column))
