"""Licence notice detection using an exact set-similarity join of text blocks and templates. Uses only Spark built-ins.

For a template of n words, a text is split into sliding windows (blocks) of 2n words with a stride of n, so any n
consecutive words fall within one block. A block matches if it contains enough of the template's distinct words.

Words are ordered by ascending frequency in the whole corpus. A matching block must contain one of the template's rarest
words (prefix filter), enough words in total (length filter), and enough words after the first shared one (positional
filter). None of the filters produces false negatives.
"""

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_intersect,
    array_remove,
    broadcast,
    col,
    expr,
    from_json,
    inline,
    lit,
    monotonically_increasing_id,
    split,
    translate,
    when,
)

from skyledger.functions.base import named_columns
from skyledger.llm.steps import document_key, settled, sanitized_text
from skyledger.operators.columns import with_columns_no_pushdown

# Words consist of ASCII letters, digits and any non-ASCII characters. Every other character is treated as a space.
_SEPARATORS = "".join(
    character for character in map(chr, range(128)) if not character.isalnum()
)
_WRITTEN = ascii_uppercase + _SEPARATORS
_READ = ascii_lowercase + " " * len(_SEPARATORS)
_INDEX_ROW_SCHEMA = (
    "struct<word string, place int, template int, label string, verbatim boolean, consecutive boolean, needed int,"
    " wording array<string>, tokens array<string>>"
)


@dataclass(frozen=True)
class Template:
    """A licence notice to match. `threshold` is the fraction of its distinct words that a block must contain.

    A `consecutive` template also requires an exact phrase match. Use it for short notices made of common words, which
    ordinary prose can contain by chance. A `verbatim` template has the same requirement and reports match positions.
    """

    label: str
    text: str
    threshold: float = 0.8
    verbatim: bool = False
    consecutive: bool = False

    def __post_init__(self):
        if not self.words or not 0 < self.threshold <= 1:
            raise ValueError(
                f"The template {self.label} needs words, and a threshold above 0 and at most 1"
            )

    @property
    def words(self) -> list[str]:
        return [
            word
            for word in self.text.translate(str.maketrans(_WRITTEN, _READ)).split(" ")
            if word
        ]


# Names of common licences, and a distinctive sentence from each one's standard notice.
TEMPLATES = (
    Template("mit", "MIT License", 1, verbatim=True),
    Template("apache", "Apache License", 1, verbatim=True),
    Template("gpl", "General Public License", 1, verbatim=True),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
    ),
    Template("apache", "Licensed under the Apache License, Version 2.0", 1),
    Template(
        "gpl",
        "under the terms of the GNU General Public License as published by the Free Software Foundation",
    ),
    Template("lgpl", "GNU Lesser General Public License", 1),
    Template("agpl", "GNU Affero General Public License", 1),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose",
    ),
    Template(
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License",
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
    Template("cc-by-nc", "Licensed under CC BY-NC", 1),
    Template("cc-by-nc", "Creative Commons Attribution-NonCommercial", 1),
    Template("cc-by-sa", "Licensed under CC BY-SA", 1),
    Template("cc-by-sa", "Creative Commons Attribution-ShareAlike", 1),
    Template("all-rights-reserved", "All rights reserved", 1, consecutive=True),
)


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES
) -> DataFrame:
    """Summarise the results of `find_matching_blocks` for each input row.

    Returns `doc_id`, `n_words`, the sorted `labels` of all matches and the highest containment as `score`. For verbatim
    templates, it also returns the match count `n_places`, the start positions of the first and last match
    (`first_word`, `last_word`) and `verbatim_labels`.

    Rows without a match, including null or empty texts, get empty arrays, zero counts and scores, and null positions.
    Rows with a duplicate or null id each get the result for their own text. Empty input returns no rows.
    """
    doc_lengths, word_order = _compute_word_stats(docs, templates)
    match_summary = (
        _joined(docs, templates, word_order)
        .groupBy("document")
        .agg(
            *named_columns(
                labels="array_sort(collect_set(label))",
                score="max(containment)",
                n_places="sum(size(starts))",
                first_word="bigint(min(array_min(starts)))",
                last_word="bigint(max(array_max(starts)))",
                verbatim_labels="array_sort(collect_set(label) FILTER (WHERE verbatim))",
            )
        )
    )
    return doc_lengths.join(match_summary, "document", "left").selectExpr(
        "document.doc_id AS doc_id",
        "bigint(n_words) AS n_words",
        "coalesce(n_places, 0) AS n_places",
        "first_word",
        "last_word",
        "coalesce(verbatim_labels, array()) AS verbatim_labels",
        "coalesce(labels, array()) AS labels",
        "coalesce(score, 0) AS score",
    )


def find_matching_blocks(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES
) -> DataFrame:
    """Return every block that meets a template's threshold. Matching ignores ASCII case; word positions are 0-based.

    The columns are `document` (including `doc_id`), the `template` index with its `label` and `verbatim` flag, the
    block's start position `first` and its words as `block`, the `containment`, and `starts`: the positions in the
    block's first half where a verbatim template begins.
    """
    _, word_order = _compute_word_stats(docs, templates)
    return _joined(docs, templates, word_order)


def _compute_word_stats(
    docs: DataFrame, templates: Sequence[Template]
) -> tuple[DataFrame, list[str]]:
    """Compute each row's `document` and `n_words`, and the template words by ascending corpus frequency, in one pass.

    Words outside the templates cannot contribute to an overlap, so they are left out of the ordering.
    """
    vocabulary = sorted({word for template in templates for word in template.words})
    tagged_words = _explode_words(docs, row=monotonically_increasing_id()).select(
        *named_columns(
            opens="IF(coalesce(position, 0) = 0, struct(row, document, size(words) AS n_words), NULL)",
            word=when(col("word").isin(vocabulary), col("word")),
        )
    )
    counts = settled(tagged_words.dropna(how="all").groupBy("opens", "word").count())
    frequency = dict(counts.groupBy("word").sum("count").collect())
    doc_lengths = counts.filter("opens IS NOT NULL").select(
        "opens.document", "opens.n_words"
    )
    return doc_lengths, sorted(vocabulary, key=lambda word: frequency.get(word, 0))


def _joined(
    docs: DataFrame, templates: Sequence[Template], word_order: list[str]
) -> DataFrame:
    # The index is safe to broadcast: it has only a few rows per template, regardless of corpus size.
    prefixes = _literal(
        _build_prefix_index(templates, word_order), f"array<{_INDEX_ROW_SCHEMA}>"
    )
    index = broadcast(
        docs.sparkSession.range(1, numPartitions=1).select(inline(prefixes))
    )

    hits = _explode_words(docs).join(index, "word")
    start_sql = "position - position % size(wording)"
    windows = hits.selectExpr(
        "*", f"explode(array({start_sql}, {start_sql} - size(wording))) AS first"
    ).filter("first >= 0")
    blocks = windows.withColumn(
        "block", expr("slice(words, first + 1, 2 * size(wording))")
    ).drop("words")
    ordered = with_columns_no_pushdown(
        blocks, held=array_intersect(_literal(word_order, "array<string>"), "block")
    )
    length_filtered = ordered.filter("size(held) >= needed")
    max_overlap_sql = (
        "least(size(tokens) - place, size(held) - array_position(held, word) + 1)"
    )
    candidates = length_filtered.filter(f"{max_overlap_sql} >= needed")

    overlap_sql = "size(array_intersect(tokens, held))"
    phrase_match_sql = "slice(block, start - first + 1, size(wording)) = wording"
    matches = candidates.filter(f"{overlap_sql} >= needed").select(
        *("document", "template", "label", "verbatim", "consecutive", "first", "block"),
        *named_columns(
            containment=f"{overlap_sql} / size(tokens)",
            starts=f"filter(sequence(first, first + size(wording) - 1), start -> consecutive AND {phrase_match_sql})",
        ),
    )
    # Filtering on an aggregate stops Spark from pushing the phrase check down ahead of the cheap filters.
    deduplicated = matches.groupBy(*matches.columns[:-1]).agg(
        *named_columns(starts="first(starts)")
    )
    verified = deduplicated.filter("NOT consecutive OR size(starts) > 0").drop(
        "consecutive"
    )
    return verified.withColumn("starts", expr("IF(verbatim, starts, array())"))


def _explode_words(docs: DataFrame, **extra_columns: Column) -> DataFrame:
    """Return one row per `word` and `position`, with its `document` and the full `words` array.

    A text without words gives one row with a null `word` and `position`. Splitting on a single literal character is
    much cheaper than regex matching. A non-outer explode would make Spark split every text a second time, just to check
    that it has words.
    """
    words = array_remove(split(translate(sanitized_text(), _WRITTEN, _READ), " "), "")
    tokenized = docs.select(
        *named_columns(document=document_key(), words=words, **extra_columns)
    )
    return tokenized.selectExpr("*", "posexplode_outer(words) AS (position, word)")


def _build_prefix_index(
    templates: Sequence[Template], word_order: list[str]
) -> list[dict]:
    """Build a row for each of a template's k + 1 rarest words, where a matching block may be missing up to k words."""
    rank = {word: position for position, word in enumerate(word_order)}
    rows = []
    for template_id, template in enumerate(templates):
        tokens = sorted(set(template.words), key=rank.get)
        min_overlap = math.ceil(Fraction(str(template.threshold)) * len(tokens))
        metadata = {
            "template": template_id,
            "label": template.label,
            "verbatim": template.verbatim,
        }
        metadata["consecutive"] = template.verbatim or template.consecutive
        metadata |= {"needed": min_overlap, "wording": template.words, "tokens": tokens}
        rows += [
            {"word": tokens[i], "place": i, **metadata}
            for i in range(len(tokens) - min_overlap + 1)
        ]
    return rows


def _literal(value: list, schema: str) -> Column:
    return from_json(lit(json.dumps(value)), schema)
