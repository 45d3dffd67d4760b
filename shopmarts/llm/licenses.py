"""License scans: where documents state a license, found by diagonal voting.

Every known notice is a template, a short row of words. Each place of a document gives
the hash of the words that start there, and a join with the templates' hashes tells which
template has the same words and where. A match votes for a diagonal: its place in the
document less its place in the template. A notice copied word for word puts all its votes
on one diagonal; an added or lost word moves the rest to a neighbouring one, so diagonals
a few words apart are merged into one span. A span counts when its matches cover enough of
the template's words.

Phrases are templates that must stand word for word.

All of this is built-in functions. The templates are few and go to every task; of the
documents, only matches and one row each are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"  # all of ASCII but digits and lower-case letters
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Labels of phrases that must stand word for word.
PHRASES = {
    "cc-by": ["cc by"],
    "gpl": ["general public license"],
    "reserved": ["all rights reserved"],
}
#: Labels of license notices, of which a few words may differ.
NOTICES = {
    "apache-2.0": [
        "Licensed under the Apache License, Version 2.0",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at",
    ],
    "bsd": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"],
    "cc-by": ["This work is licensed under a Creative Commons Attribution 4.0 International License"],
    "cc-by-nc": ["Licensed under CC BY-NC 4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"],
    "gpl-3.0": [
        "licensed under the GNU General Public License, version 3",
        "under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License",
    ],
    "mit": [
        "Released under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    ],
    "mpl-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"],
}
LEAST_SHARE = 0.8
SHIFT = 3  # how far apart diagonals of one span are
SHORT, LONG = 2, 5  # words of a hash; long ones are for templates of LONG_TEMPLATE words or more
LONG_TEMPLATE = 12


def license_words(text: Column) -> Column:
    """Words of a text: runs of digits, letters and characters beyond ASCII, with A-Z in lower case."""
    return F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), SEPARATORS), "")


def _gram(words: Column, at: Column, width: int) -> Column:
    return F.xxhash64(*[F.get(words, at + i) for i in range(width)])


def _templates(spark: SparkSession, phrases: dict[str, list[str]], notices: dict[str, list[str]]) -> DataFrame:
    """One row for each place of a template: the hash of the words there, the words, and what template it is."""
    rows = [F.struct(F.lit(label).alias("label"), F.lit(text).alias("text"), F.lit(exact).alias("exact")) for texts, exact in ((phrases, True), (notices, False)) for label in texts for text in texts[label]]
    templates = spark.range(1).select(F.posexplode(F.array(*rows)).alias("template", "t")).select("template", "t.label", "t.exact", license_words(F.col("t.text")).alias("template_words"))
    length = F.size("template_words")
    width = F.when(length < LONG_TEMPLATE, SHORT).otherwise(LONG)
    places = templates.select("*", length.alias("length"), width.alias("width"), F.explode(F.sequence(F.lit(0), length - width)).alias("template_at"))
    gram = F.when(F.col("width") == SHORT, _gram(F.col("template_words"), F.col("template_at"), SHORT)).otherwise(_gram(F.col("template_words"), F.col("template_at"), LONG))
    return places.select("template", "label", "exact", "length", "width", "template_at", gram.alias("gram"), F.slice("template_words", F.col("template_at") + 1, F.col("width")).alias("same"))


def scan_licenses(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", phrases: dict[str, list[str]] | None = None, notices: dict[str, list[str]] | None = None) -> DataFrame:
    """Per document its id, `n_words`, and `licenses`: spans as structs of start, label, exact and share, in order of start.

    `start` counts words from 0, `exact` tells phrases from notices, and `share` is how much of the template is there.
    Templates need two words at least. Null and empty texts have no words and no spans. Repeated rows, and rows without an
    id, each give a row of their own. Other columns are not read.
    """
    templates = _templates(docs.sparkSession, PHRASES if phrases is None else phrases, NOTICES if notices is None else notices)
    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("id"), license_words(F.col(text_column)).alias("words"))
    places = texts.select("row", "id", "words", F.size("words").alias("n_words"), F.posexplode_outer("words").alias("at", "word"))
    grams = places.select("*", F.explode(F.array(_gram(F.col("words"), F.col("at"), SHORT), _gram(F.col("words"), F.col("at"), LONG))).alias("hash"))
    joined = grams.join(F.broadcast(templates), F.col("hash") == F.col("gram"), "left")
    same = F.slice("words", F.col("at") + 1, F.col("width")) == F.col("same")
    # A document's first place stays without a match too, so that each document has a row in the end.
    votes = joined.where(same | F.coalesce(F.col("at") == 0, F.lit(True))).select(
        "row", "id", "n_words", "at", *[F.when(same, F.col(c)).alias(c) for c in ("template", "label", "exact", "length", "width", "template_at")]
    )
    covered = F.sequence("template_at", F.col("template_at") + F.col("width") - 1)
    # All that follows is per document, so dealing rows by document once is enough.
    diagonals = (
        votes.repartition("row")
        .groupBy("row", "template", (F.col("at") - F.col("template_at")).alias("diagonal"))
        .agg(F.first("id").alias("id"), F.first("n_words").alias("n_words"), F.first("label").alias("label"), F.first("exact").alias("exact"), F.first("length").alias("length"), F.min("at").alias("start"), F.flatten(F.collect_list(covered)).alias("covered"))
    )
    in_order = W.partitionBy("row", "template").orderBy("start", "diagonal")
    apart = F.col("exact") | F.coalesce(F.abs(F.col("diagonal") - F.lag("diagonal").over(in_order)) > SHIFT, F.lit(True))
    spans = (
        diagonals.withColumn("apart", apart.cast("int"))
        .withColumn("span", F.sum("apart").over(in_order))
        .groupBy("row", "template", "span")
        .agg(F.first("id").alias("id"), F.first("n_words").alias("n_words"), F.first("label").alias("label"), F.first("exact").alias("exact"), F.min("start").alias("start"), (F.size(F.array_distinct(F.flatten(F.collect_list("covered")))) / F.first("length")).alias("share"))
    )
    verified = F.when(F.col("share") >= F.when(F.col("exact"), 1.0).otherwise(LEAST_SHARE), F.struct(F.col("start").cast("long").alias("start"), "label", "exact", "share"))
    return spans.groupBy("row").agg(F.first("id").alias(id_column), F.first("n_words").cast("long").alias("n_words"), F.array_sort(F.collect_list(verified)).alias("licenses")).drop("row")


def license_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licenses that each document states: how often and where the phrases stand, all labels, and the best match's share."""
    docs = scan_licenses(spark.read.parquet(f"{source_dir}/documents.parquet"))
    base = F.filter("licenses", lambda s: s["exact"])
    labels = lambda spans: F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")
    return docs.select(
        "doc_id",
        "n_words",
        F.size(base).cast("long").alias("n_base"),
        F.get(base, F.lit(0))["start"].alias("first_word"),
        F.get(base, F.size(base) - 1)["start"].alias("last_word"),
        labels(base).alias("base_labels"),
        labels(F.col("licenses")).alias("labels"),
        F.coalesce(F.array_max(F.transform("licenses", lambda s: s["share"])), F.lit(0.0)).alias("score"),
    )
