"""Licence notices in texts, found by an exact set-similarity join in DataFrame functions only.

Texts are cut into overlapping blocks of words. A block matches a template
if it holds a large enough share of the template's distinct words. So only
words that occur in some template matter; each text is read once and reduced
to those. They are ordered by how often they occur in all texts, rarest
first. A block that matches must hold one of the template's first few words
in that order, and one of those must be among its own first few. How many
words block and template have, and where the shared word stands in both
orders, bound what they can share and rule out most pairs; what remains is
counted in full.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.llm.common import stored

# ``(label, text)``. A phrase counts where its words stand one after the other.
PHRASES = (
    ("gpl", "gnu general public license"), ("apache", "apache license"), ("cc-by", "cc by"), ("mit", "mit license"),
    ("agpl", "affero general public license"), ("bsd", "bsd license"), ("cc-by-nc", "cc by nc"), ("cc-by-nd", "cc by nd"),
    ("cc-by-sa", "cc by sa"), ("isc", "isc license"), ("lgpl", "lesser general public license"), ("mpl", "mozilla public license"),
)
# A notice counts if a block holds most of its words, whatever was reworded.
NOTICES = (
    ("apache", "you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("gpl", "you can redistribute it and/or modify it under the terms of the GNU General Public License"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("public-domain", "This is free and unencumbered software released into the public domain"),
)
CONTAINMENT = 0.8
# A block has twice the words of the stride between blocks, so every passage of up to
# STRIDE words lies whole in the block in whose first half it begins.
STRIDE = 32
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """Words of a text: runs of ASCII letters, digits and anything beyond ASCII, with A-Z in lower case."""
    return F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), _UPPER, _LOWER), SEPARATORS), "")


def _template(label: str, text: str, share: float) -> dict:
    """A template with its words in order; fewer than ``needed`` distinct ones in common are no match."""
    said = re.sub(SEPARATORS, " ", text.translate(str.maketrans(_UPPER, _LOWER))).split()
    if not 0 < len(said) <= STRIDE:
        raise ValueError(f"a template must have 1 to {STRIDE} words: {text!r}")
    return {"label": label, "template": " ".join(said), "said": said, "needed": ceil(share * len(set(said)) - 1e-9), "phrase": share == 1.0}


def _template_words(documents: DataFrame, vocabulary: list[str]) -> DataFrame:
    """``(row, doc_id, n_words, chunks)``: the words of ``vocabulary`` and their places in every run of ``STRIDE`` words."""
    split = documents.select("doc_id", words(F.col("text")).alias("words"))
    known = F.transform("words", lambda w, i: F.when(w.isin(vocabulary), F.struct(i.alias("place"), w.alias("word"))))
    split = split.select("doc_id", F.size("words").cast("long").alias("n_words"), known.alias("known"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("known"), F.lit(1)), F.lit(STRIDE))
    return split.select(F.monotonically_increasing_id().alias("row"), "doc_id", "n_words",
                        F.transform(starts, lambda i: F.array_compact(F.slice("known", i, STRIDE))).alias("chunks"))


def license_blocks(texts: DataFrame, templates: list[dict]) -> DataFrame:
    """``(row, block, template, label, phrase, share, places)`` for every block of ``texts(row, chunks)`` that matches.

    ``share`` is the part of the template's distinct words that the block
    holds. ``places`` are those in the first half of the block at which the
    template's words stand one after the other.
    """
    counts = texts.select(F.explode(F.flatten("chunks")).alias("w")).groupBy("w.word").count().collect()
    count = {r[0]: r[1] for r in counts}
    order = sorted({w for t in templates for w in t["said"]}, key=lambda w: (count.get(w, 0), w))
    rank = {w: k for k, w in enumerate(order)}
    index, first_words = [], set()
    for t in templates:
        ranks = sorted({rank[w] for w in t["said"]})
        for place, r in enumerate(ranks[:len(ranks) - t["needed"] + 1]):
            index.append((r, place, ranks, t["needed"], t["template"], t["label"], t["phrase"], t["said"]))
            first_words.add(order[r])
    # The index has a few rows per template.
    index = F.broadcast(texts.sparkSession.createDataFrame(
        index, "rank int, place int, ranks array<int>, needed int, template string, label string, phrase boolean, said array<string>"))

    # Each block is a run of words and the next one.
    pairs = F.transform("chunks", lambda c, k: F.struct(
        k.alias("block"), c.alias("first"), F.concat(c, F.coalesce(F.get("chunks", k + 1), F.slice(c, 1, 0))).alias("all")))
    rare = F.filter(pairs, lambda p: F.exists(p["all"], lambda w: w["word"].isin(sorted(first_words))))
    blocks = texts.select("row", F.explode(rare).alias("b")).select("row", "b.*")
    ranked = F.transform(F.array_distinct("all.word"), lambda w: F.array_position(F.lit(order), w).cast("int") - 1)
    blocks = blocks.select("*", F.array_sort(ranked).alias("own")).select("*", F.posexplode("own").alias("own_place", "rank"))

    left = F.least(F.size("own") - F.col("own_place"), F.size("ranks") - F.col("place"))
    shared = F.size(F.array_intersect("own", "ranks"))
    # A block and a template may share several of their first words; the first such word speaks for the pair.
    found = (blocks.join(index, "rank").where((F.size("own") >= F.col("needed")) & (left >= F.col("needed")))
             .where(F.array_min(F.array_intersect("own", "ranks")) == F.col("rank")).where(shared >= F.col("needed")))
    follows = lambda at: F.forall(F.transform("said", lambda w, i: F.struct((at + i).alias("place"), w.alias("word"))),
                                  lambda w: F.array_contains("all", w))
    places = F.filter("first.place", follows)
    return found.select("row", "block", "template", "label", "phrase", (shared / F.size("ranks")).alias("share"), places.alias("places"))


def scan_licenses(documents: DataFrame, phrases: Sequence[tuple[str, str]] = PHRASES, notices: Sequence[tuple[str, str]] = NOTICES,
                  containment: float = CONTAINMENT) -> DataFrame:
    """``(doc_id, n_words, found)`` for every row of ``documents(doc_id, text)``.

    ``found`` lists ``(label, template, block, share, places)`` for every
    block of ``2 * STRIDE`` words in which a phrase stands word for word or
    that holds at least ``containment`` of a notice's distinct words; a block
    begins at word ``STRIDE * block``. Places count words from 0 and each is
    listed once. A null text has no words. Repeated rows each come back;
    other columns are ignored.
    """
    templates = [_template(label, text, 1.0) for label, text in phrases] + [_template(label, text, containment) for label, text in notices]
    texts = stored(_template_words(documents, sorted({w for t in templates for w in t["said"]})), "template-words")
    blocks = license_blocks(texts, templates).where("not phrase or size(places) > 0")
    found = blocks.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("label", "template", "block", "share", "places"))).alias("found"))
    return texts.select("row", "doc_id", "n_words").join(found, "row", "left").select(
        "doc_id", "n_words", F.coalesce("found", F.array().cast(found.schema["found"].dataType)).alias("found"))
