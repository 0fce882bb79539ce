"""License notices in documents, found by diagonal voting.

All rolling word pairs of a text are joined by hash to the places of the same pairs in
the notices.  A notice that stands in the text puts its pairs on one diagonal (place in
the text minus place in the notice); words added or left out move the rest to a
neighbouring diagonal.  Diagonals are counted, neighbours merged, and a span counts when
enough of the notice is there.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ventana.operators.ranking import materialize
from ventana.sources.tables import read_table

#: Phrases that count wherever their words stand in a row, with their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
#: Notices that may be worded a little differently, with their labels.
NOTICES = {
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "licensed under the apache license version 2 0": "apache",
    "licensed under cc by nc 4 0": "cc-by-nc",
    "this work is licensed under the gnu general public license": "gpl",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
    "released into the public domain": "public-domain",
    "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software": "mit",
    "you may not use this file except in compliance with the license": "apache",
    "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer": "bsd",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted": "isc",
    "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation": "gpl",
    "this program and the accompanying materials are made available under the terms of the eclipse public license": "epl",
    "distributed under the boost software license version 1 0": "boost",
    "this is free and unencumbered software released into the public domain": "public-domain",
}
#: Least share of a notice's word pairs in a span, and how far merged diagonals lie apart.
LEAST_SHARE, NEAR = 0.75, 2
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _text(column: str) -> Column:
    return F.translate(F.col(column).cast("string"), string.ascii_uppercase, string.ascii_lowercase)


def _pairs(words: str) -> Column:
    """Hashes of the rolling word pairs of an array of words."""
    following = F.slice(words, F.lit(2), F.greatest(F.lit(0), F.size(words) - 1))
    return F.zip_with(F.slice(words, F.lit(1), F.greatest(F.lit(0), F.size(words) - 1)), following, lambda a, b: F.xxhash64(a, b))


def _templates(spark: SparkSession) -> DataFrame:
    """(pair, at, template, label, exact, pairs) for every word pair of the phrases and notices."""
    entries = [
        F.struct(F.lit(k).alias("template"), F.lit(text).alias("text"), F.lit(label).alias("label"), F.lit(text in PHRASES).alias("exact"))
        for k, (text, label) in enumerate([*PHRASES.items(), *NOTICES.items()])
    ]
    rows = spark.range(1).select(F.inline(F.array(*entries))).withColumn("words", F.split("text", " "))
    rows = rows.withColumn("pairs", F.size("words") - 1)
    return rows.select("template", "label", "exact", "pairs", F.posexplode(_pairs("words")).alias("at", "pair"))


def scan_licenses(docs: DataFrame) -> DataFrame:
    """License phrases and notices per document.

    ``docs`` needs ``doc_id`` (long) and ``text``; other columns are ignored.  Words are
    runs of ASCII letters and digits and of all other characters beyond ASCII, with A-Z in
    lower case.  Returns a row for each row with a doc_id: ``n_words``; ``n_base``,
    ``first_word`` and ``last_word`` (number of places of PHRASES, and the smallest and
    largest, null without any); ``base_labels`` and ``labels`` (also of NOTICES), sorted
    and joined by commas, empty without any; and ``score``, the largest share found of a
    phrase or notice that counts, else 0.  Null texts count as empty.  Rows that repeat a
    doc_id must repeat the text too.
    """
    texts = docs.select(F.col("doc_id").cast("long"), _text("text").alias("text")).where("doc_id IS NOT NULL")
    words = texts.select("doc_id", F.regexp_extract_all("text", F.lit(WORD), F.lit(0)).alias("words"))
    pairs = words.select("doc_id", F.posexplode(_pairs("words")).alias("place", "pair"))
    hits = pairs.join(F.broadcast(_templates(docs.sparkSession)), "pair").withColumn("diagonal", F.col("place") - F.col("at"))

    template = ["doc_id", "template", "label", "exact", "pairs"]
    votes = hits.groupBy(*template, "diagonal").agg(F.collect_set("at").alias("found"))
    # Single common pairs end here, unless they are a quarter of a short notice.
    votes = materialize(votes.where("size(found) = pairs OR NOT exact AND (size(found) >= 2 OR size(found) * 4 >= pairs)"))
    along = Window.partitionBy("doc_id", "template").orderBy("diagonal")
    new = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(along) > NEAR, F.lit(True)) | F.col("exact")
    spans = votes.withColumn("new", new.cast("int")).withColumn("span", F.sum("new").over(along))
    spans = spans.groupBy(*template, "span").agg(
        F.min("diagonal").alias("start"), F.size(F.array_distinct(F.flatten(F.collect_list("found")))).alias("n")
    )
    spans = spans.withColumn("share", F.col("n") / F.col("pairs")).where(F.col("share") >= LEAST_SHARE)

    base = F.when(F.col("exact"), F.col("start")).cast("long")
    found = spans.groupBy("doc_id").agg(
        F.count(base).alias("n_base"),
        F.min(base).alias("first_word"),
        F.max(base).alias("last_word"),
        F.array_join(F.array_sort(F.collect_set(F.when(F.col("exact"), F.col("label")))), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.collect_set("label")), ",").alias("labels"),
        F.max("share").alias("score"),
    )
    counts = texts.select("doc_id", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("n_words"))
    return counts.join(found, "doc_id", "left").select(
        "doc_id", "n_words", F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"), "first_word", "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"), F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License scan of the whole ``documents`` table."""
    return scan_licenses(read_table(spark, tables_dir, "documents"))
