"""License notices in texts, found by votes on diagonals.

Every pair of neighbouring words of a text is hashed and looked up among the pairs of all known
phrases. A hit at word ``at`` of the text and word ``place`` of the phrase votes for the diagonal
``at - place``, which is where the phrase would start. Votes on one diagonal are a literal copy;
a word left out or put in moves the rest of a notice to a neighbouring diagonal, so neighbours
are merged before a notice's share of found words is judged.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Phrases that name a license; all of their words must stand side by side.
NAMES = {
    "apache": ["apache license"],
    "gpl": ["general public license"],
    "mit": ["mit license"],
}
# Sentences of common license notices, as lower-case words; some words may be missing or added.
NOTICES = {
    "agpl-3.0": ["licensed under the gnu affero general public license version 3"],
    "apache-2.0": ["licensed under the apache license version 2 0"],
    "bsd": ["redistribution and use in source and binary forms with or without modification are permitted provided that "
            "the following conditions are met"],
    "cc-by": ["licensed under a creative commons attribution 4 0 international license", "licensed under cc by 4 0"],
    "cc-by-nc": ["licensed under a creative commons attribution noncommercial 4 0 international license", "licensed under cc by nc 4 0"],
    "gpl-3.0": ["licensed under the gnu general public license version 3"],
    "isc": ["permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"],
    "mit": ["permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
            "documentation files the software to deal in the software without restriction"],
    "mpl-2.0": ["this source code form is subject to the terms of the mozilla public license v 2 0"],
    "unlicense": ["this is free and unencumbered software released into the public domain"],
}
SLIP = 2  # diagonals to either side that count as neighbours
LEAST_SHARE = 0.9  # of a notice's words; at most the rest may come on top


def license_words(text: Column) -> Column:
    """The runs of letters and digits, A-Z in lower case; every character beyond ASCII counts as a letter."""
    lower = F.translate(F.coalesce(text, F.lit("")), ascii_uppercase, ascii_lowercase)
    return F.array_remove(F.split(lower, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def _pairs(words: Column, make) -> Column:
    """``make(word, next word)`` for each neighbouring pair."""
    n = F.greatest(F.size(words) - 1, F.lit(0))
    return F.zip_with(F.slice(words, F.lit(1), n), F.slice(words, F.lit(2), n), make)


def _phrases(spark: SparkSession, names: dict[str, list[str]], notices: dict[str, list[str]]) -> DataFrame:
    """One row per pair of neighbouring words of each phrase."""
    known = [F.struct(F.lit(label).alias("label"), F.lit(literal).alias("literal"), F.split(F.lit(phrase), " ").alias("phrase"))
             for literal, group in ((True, names), (False, notices)) for label, phrases in group.items() for phrase in phrases]
    each = spark.range(1).select(F.inline(F.array(*known)))
    return (each.select("*", F.posexplode(_pairs(F.col("phrase"), lambda a, b: F.struct(F.xxhash64(a, b).alias("pair"), a.alias("word"), b.alias("next")))))
            .select("label", "literal", F.size("phrase").alias("length"), F.col("pos").alias("place"), "col.*",
                    F.xxhash64("phrase").alias("phrase")))


def find_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  names: dict[str, list[str]] = NAMES, notices: dict[str, list[str]] = NOTICES) -> DataFrame:
    """Where each text names a license or quotes a license notice.

    Returns one row per row of ``docs``, repeated ones too: ``id_col``, ``n_words`` and ``found``,
    an array of (``label``, ``literal``, ``first_word``, ``last_word``, ``share``) with words counted
    from 0. ``literal`` is true for phrases of ``names``, which must appear word for word. Phrases
    of ``notices`` appear with at least ``LEAST_SHARE`` of their words. Phrases have two words at
    least. A NULL text is empty; an empty text has no words and nothing found.
    """
    words = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("digest"), license_words(F.col(text_col)).alias("words"))
    pairs = words.select("*", _pairs(F.col("words"), lambda a, b: F.xxhash64(a, b)).alias("pairs"))
    # Place -1 stands for the text itself, so that texts without a hit stay.
    at = pairs.select("id", "digest", "words", F.posexplode(F.concat(F.array(F.lit(0).cast("bigint")), "pairs")).alias("at", "pair"))
    phrases = _phrases(docs.sparkSession, names, notices)
    itself = phrases.limit(1).select(*(F.lit(None).cast(t).alias(c) if c != "pair" else F.lit(0).cast("bigint").alias(c) for c, t in phrases.dtypes))
    hits = at.join(F.broadcast(phrases.unionByName(itself)), "pair").where(
        ((F.col("at") == 0) & F.col("phrase").isNull())
        | ((F.col("at") > 0) & (F.try_element_at("words", F.col("at")) == F.col("word")) & (F.try_element_at("words", F.col("at") + 1) == F.col("next"))))

    # Equal rows give equal votes; they are counted as copies and told apart again at the end.
    phrase = ["phrase", "label", "literal", "length"]
    votes = hits.select("id", "digest", *phrase, "place", (F.col("at") - 1 - F.col("place")).alias("start"), F.size("words").alias("n_words"))
    diagonals = (votes.groupBy("id", "digest", *phrase, "start")
                 .agg(F.collect_set("place").alias("places"), F.max("n_words").alias("n_words"),
                      F.count_if(F.col("phrase").isNull()).alias("copies")))
    near = Window.partitionBy("id", "digest", "phrase").orderBy("start").rangeBetween(-SLIP, SLIP)
    rank = F.struct(F.size("places"), -F.col("start"))
    merged = diagonals.withColumns({"first_word": F.col("start") + F.array_min("places"), "last_word": F.col("start") + F.array_max("places") + 1}).withColumns({
        "near_places": F.array_distinct(F.flatten(F.collect_list("places").over(near))), "leads": F.max(rank).over(near) == rank,
        "near_first": F.min("first_word").over(near), "near_last": F.max("last_word").over(near)})

    def share_of(places: str) -> Column:
        return F.size(F.array_union(places, F.transform(places, lambda p: p + 1))) / F.col("length")

    added = F.col("near_last") - F.col("near_first") + 1 - F.col("length")
    notice = F.col("leads") & (share_of("near_places") >= LEAST_SHARE) & (added <= F.col("length") * (1 - LEAST_SHARE))
    wanted = F.when(F.col("literal"), share_of("places") == 1).otherwise(notice)
    judged = merged.withColumns({"share": F.when(F.col("literal"), 1.0).otherwise(share_of("near_places")),
                                 "first_word": F.when(F.col("literal"), F.col("first_word")).otherwise(F.col("near_first")),
                                 "last_word": F.when(F.col("literal"), F.col("last_word")).otherwise(F.col("near_last"))})
    found = F.struct(F.col("first_word").cast("bigint").alias("first_word"), F.col("last_word").cast("bigint").alias("last_word"), "label", "literal", "share")
    return (judged.where(F.col("phrase").isNull() | wanted).groupBy("id", "digest")
            .agg(F.max("n_words").cast("bigint").alias("n_words"), F.max("copies").alias("copies"),
                 F.sort_array(F.collect_list(F.when(F.col("phrase").isNotNull(), found))).alias("found"))
            .select(F.col("id").alias(id_col), "n_words", "found", F.explode(F.sequence(F.lit(1).cast("bigint"), "copies")))
            .drop("col"))
