"""Licence statements in texts, found by diagonal voting.

Every run of a few words in a text is joined by its hash to the places where known statements hold
the same run. Each match votes for a diagonal: its place in the text less its place in the statement.
A faithful copy puts all its votes on one diagonal; a copy with words put in or left out spreads them
over neighbouring ones, which are merged. A span counts when enough of the statement's words are
found in it.

Everything is a DataFrame expression. The statements are a short fixed list, so they are broadcast.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Statement:
    """Wording that shows a licence. One shorter than ``LONG`` words must occur whole."""

    label: str
    text: str


#: Words of a run, for short and for long statements. Longer runs keep everyday word pairs out.
SHORT_RUN, LONG_RUN = 2, 4
LONG = 12
#: Share of a long statement's words that a span must hold.
COVERED = 0.8
#: Words put in or left out between two runs that still belong to one copy.
SHIFT = 3

PHRASES = [
    Statement("cc-by", "cc by"),
    Statement("gpl", "general public license"),
    Statement("reserved", "all rights reserved"),
]
STATEMENTS = [
    *PHRASES,
    Statement("agpl", "affero general public license"),
    Statement("apache-2.0", "apache license version 2"),
    Statement("apache-2.0", "spdx license identifier apache 2 0"),
    Statement("bsd", "bsd license"),
    Statement("cc-by-nc", "cc by nc"),
    Statement("cc-by-sa", "cc by sa"),
    Statement("gpl-3", "general public license version 3"),
    Statement("lgpl", "lesser general public license"),
    Statement("mit", "mit license"),
    Statement("mit", "spdx license identifier mit"),
    Statement("mpl-2.0", "mozilla public license"),
    Statement("public-domain", "dedicated to the public domain"),
    Statement("mit", """
        Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation
        the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software"""),
    Statement("isc", """
        Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
        granted, provided that the above copyright notice and this permission notice appear in all copies"""),
    Statement("bsd", """
        Redistribution and use in source and binary forms, with or without modification, are permitted provided that
        the following conditions are met"""),
    Statement("apache-2.0", """
        you may not use this file except in compliance with the License. You may obtain a copy of the License at"""),
    Statement("gpl", """
        This program is free software: you can redistribute it and/or modify it under the terms of the GNU General
        Public License as published by the Free Software Foundation"""),
    Statement("cc-by", """
        This work is licensed under a Creative Commons Attribution 4.0 International License"""),
    Statement("public-domain", """
        This is free and unencumbered software released into the public domain"""),
]

_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_NO_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]++"


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.translate(text, _CAPITALS, _SMALL), _NO_WORD), "")


def _runs(words: Column, size: int) -> Column:
    """(at, run) of the ``size`` words from each word on; fewer at the end."""
    return F.transform(words, lambda word, i: F.struct(
        i.alias("at"), F.concat_ws(" ", word, *[F.get(words, i + k) for k in range(1, size)]).alias("run")))


def _templates(spark: SparkSession, statements: list[Statement]) -> DataFrame:
    """(statement, label, length, place, size, run, hash): every run of every statement."""
    rows = F.array(*[F.struct(F.lit(i).alias("statement"), F.lit(s.label).alias("label"), F.lit(s.text).alias("text"))
                     for i, s in enumerate(statements)])
    table = spark.range(1).select(F.inline(rows)).withColumn("words", _words(F.col("text"))).withColumn("length", F.size("words"))
    table = table.withColumn("size", F.when(F.col("length") < LONG, SHORT_RUN).otherwise(LONG_RUN))
    runs = F.when(F.col("length") < LONG, _runs(F.col("words"), SHORT_RUN)).otherwise(_runs(F.col("words"), LONG_RUN))
    runs = table.select("statement", "label", "length", "size", F.inline(runs)).withColumnRenamed("at", "place")
    return runs.where(F.col("place") <= F.col("length") - F.col("size")).withColumn("hash", F.xxhash64("run"))


def find_licences(docs: DataFrame, statements: list[Statement] = STATEMENTS) -> DataFrame:
    """(doc_id, n_words, found): licence statements in each whole text.

    Words are runs of ASCII letters (A to Z lower-cased), digits and non-ASCII characters. ``found``
    is an array of (first, last, statement, label, covered) by place: the span's first and last word,
    the statement's place in ``statements`` and the share of its words that the span holds. Null and
    empty texts have none; repeated rows keep a row each; other columns are ignored.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    # Copies of a row have the same result, so they can share one key.
    document = ["doc_id", "text_hash", "n_chars", "n_words"]
    texts = docs.select("doc_id", F.xxhash64(text).alias("text_hash"), F.length(text).alias("n_chars"), _words(text).alias("words"))
    marker = F.array(F.struct(F.lit(-1).alias("at"), F.lit("").alias("run")))
    runs = texts.withColumn("n_words", F.size("words")).select(
        *document, F.inline(F.concat(marker, _runs(F.col("words"), SHORT_RUN), _runs(F.col("words"), LONG_RUN)))).withColumn("hash", F.xxhash64("run"))
    # The marker keeps a row for documents without any match.
    votes = runs.join(F.broadcast(_templates(docs.sparkSession, statements)), ["hash", "run"], "left").where(
        F.col("statement").isNotNull() | (F.col("at") == -1))
    # What belongs to a document meets once; all further steps keep this partitioning.
    votes = votes.select(*document, "statement", "label", "length", "size", "at", "place").repartition("doc_id", "text_hash")
    template = ["statement", "label", "length", "size"]
    diagonals = votes.groupBy(*document, *template, (F.col("at") - F.col("place")).alias("diagonal")).agg(
        F.min("at").alias("first"), (F.max("at") + F.col("size") - 1).alias("last"), F.collect_set("place").alias("places"),
        F.count("*").alias("rows"))
    before = F.lag("diagonal").over(Window.partitionBy(*document, "statement").orderBy("diagonal"))
    apart = F.when((F.col("length") >= LONG) & (F.col("diagonal") - before <= SHIFT), 0).otherwise(1)
    spans = diagonals.withColumn("apart", apart).withColumn(
        "span", F.sum("apart").over(Window.partitionBy(*document, "statement").orderBy("diagonal")))
    merged = spans.groupBy(*document, *template, "span").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.flatten(F.collect_list("places")).alias("places"),
        F.sum("rows").alias("rows"))
    words = F.array_distinct(F.flatten(F.transform("places", lambda p: F.sequence(p, p + F.col("size") - 1))))
    covered = F.size(words) / F.col("length")
    enough = F.when(F.col("length") < LONG, 1.0).otherwise(COVERED)
    found = F.when(covered >= enough, F.struct("first", "last", "statement", "label", covered.alias("covered")))
    by_document = merged.groupBy(*document).agg(
        F.array_sort(F.collect_list(found)).alias("found"), F.sum(F.when(F.col("statement").isNull(), F.col("rows"))).alias("copies"))
    return by_document.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).select("doc_id", "n_words", "found")


def documents_with_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: where licence phrases stand, the licences it states and how fully."""
    found = find_licences(spark.read.parquet(f"{folder}/documents.parquet"), STATEMENTS)
    phrases = F.filter("found", lambda f: f["statement"] < len(PHRASES))
    starts = F.transform(phrases, lambda f: f["first"].cast("long"))

    def labels(spans: Column | str) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda f: f["label"]))), ",")

    return found.select(
        "doc_id", F.col("n_words").cast("long").alias("n_words"), F.size(phrases).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"), labels(phrases).alias("base_labels"),
        labels("found").alias("labels"), F.coalesce(F.array_max(F.transform("found", lambda f: f["covered"])), F.lit(0.0)).alias("score"))
