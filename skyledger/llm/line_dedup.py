"""Exact and near-duplicate line removal across a corpus. Uses only Spark built-ins.

Each line is normalised to its lower-cased words and identified by their 64-bit hash, so exact duplicates collapse into
one row before any comparison. Lines whose SimHashes share a block are candidates in that block's bucket (see
`line_sketches`). Candidates are linked if their word-level edit similarity is high enough, and each connected component
keeps its first occurrence.

All exact duplicates are found, and no line is removed without a verified match. Candidate generation is probabilistic:
recall is high for very similar lines and drops towards the similarity threshold. Two similar lines that do share a
bucket always end up in the same component, regardless of bucket size: a comparison is skipped only if the two are
already connected, or if they share too few words to be similar.
"""

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    col,
    count,
    expr,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from skyledger.functions.base import named_columns, quoted
from skyledger.llm.components import find_connected_components, with_component
from skyledger.llm.line_sketches import LineSketch
from skyledger.llm.steps import (
    WORD,
    document_key,
    settled,
    checkpoint_with_metric,
    tokenize_words,
    materialize_to_parquet,
)
from skyledger.operators.columns import with_columns_no_pushdown
from skyledger.operators.lookup import computed_for_lookup, lookup
from skyledger.runtime.files import working_folder
from skyledger.runtime.scratch import get_checkpoint_dir

# Buckets with more lines than this are salted to spread pair generation across several tasks.
_LINES_PER_SALT = 256
# The four UTF-8 bytes of U+80000, and a mask of the bits that can be set in them to give another valid character.
_FIRST_SYMBOL = 0xF2808080
_SYMBOL_BITS = 0x013F3F3F
# One line in this many is sampled as a probe to detect hot buckets. A bucket with thousands of lines almost always
# contains several probes, while a small one rarely does.
_LINES_PER_PROBE = 256


def dedupe_lines(
    docs: DataFrame,
    min_similarity: float = 0.8,
    sketch: LineSketch = LineSketch(),
    crowd: int = 12,
) -> DataFrame:
    """Remove duplicate lines from `text`, and add `n_lines` and the 0-based line numbers in `removed_lines`.

    Similarity is 1 - (word edit distance / word count of the longer line). Punctuation and symbols are ignored, so
    `low: -5` is a duplicate of `low: 5`. The default `sketch` is suitable for thresholds of 0.8 and above. Buckets with
    more than `crowd` lines are split by their rarest words before pairing, which affects cost but loses no matches.

    The first occurrence is kept, ordered by `doc_id` (nulls last) and then by line number. Lines without words, such as
    blank lines, are always kept. No rows are dropped: a null text stays null, a text that loses every line becomes
    empty, and empty input gives empty output. Rows with the same id and text are treated as one document and all get
    its result. Lines are compared in full, at a cost quadratic in their word count. Other columns pass through.
    """
    if not 0 < min_similarity <= 1:
        raise ValueError(
            f"The similarity must be above 0 and at most 1, not {min_similarity}"
        )
    spark = docs.sparkSession
    with working_folder(spark, get_checkpoint_dir(spark), "lines") as temp_dir:
        lines = materialize_to_parquet(
            _distinct_lines(docs, sketch), f"{temp_dir}/distinct", compressed=False
        )
        members = settled(_find_candidate_buckets(lines, min_similarity))
        candidates = lines.join(
            members.select("line").distinct().hint("shuffle_hash"), "line", "left_semi"
        )
        encoded = materialize_to_parquet(
            _encode_lines_as_symbols(docs, settled(candidates.select("place"))),
            f"{temp_dir}/spelled",
            compressed=False,
        )
        clustered = settled(
            _cluster_similar_lines(members, encoded, min_similarity, crowd)
        )
        first_occurrences = clustered.groupBy("component").agg(
            *named_columns(first="min(place)")
        )
        near_duplicates = lookup(clustered, first_occurrences, ["component"]).filter(
            "place != first"
        )
        kept_lines = settled(_collect_kept_line_numbers(lines, near_duplicates))
    return _remove_duplicate_lines(docs, kept_lines)


def _distinct_lines(docs: DataFrame, sketch: LineSketch) -> DataFrame:
    """Return each distinct `line` that has words, with its first location (`place`), `n_words` and `buckets`."""
    keyed = docs.select(document_key().alias("document"), "text")
    lines = keyed.selectExpr(
        "document", "posexplode(split(text, '\\n')) AS (line_no, text)"
    )
    located = lines.select(*named_columns(place="struct(document, line_no)"), "text")
    tokenized = (
        with_columns_no_pushdown(located, words=tokenize_words("text"))
        .filter("size(words) > 0")
        .drop("text")
    )
    sketched = sketch.with_buckets(
        tokenized.withColumns({"line": xxhash64("words"), "n_words": size("words")})
    )
    aggregates = named_columns(
        n_words="any_value(n_words)", place="min(place)", buckets="any_value(buckets)"
    )
    return sketched.groupBy("line").agg(*aggregates)


def _find_candidate_buckets(lines: DataFrame, min_similarity: float) -> DataFrame:
    """Return each `line` and `bucket` where a near-duplicate is possible, with the `pivot` line to compare with first.

    Almost every bucket has a single line, so map-side aggregation would save nothing. Instead, all entries are shuffled
    once and counted over a window. A bucket with several probes is already known to have multiple lines and uses one
    probe as its pivot. Its lines are all kept and salted across partitions, so a hot bucket does not skew one task.
    """
    fuzzy_eligible = lines.filter(
        f"{_max_edits_sql('n_words + 1', min_similarity)} > 0"
    )
    entries = fuzzy_eligible.selectExpr("line", "n_words", "explode(buckets) AS bucket")
    probes = entries.filter(f"line % {_LINES_PER_PROBE} = 0").groupBy("bucket")
    hot_buckets = (
        probes.agg(*named_columns(scout="min(line)", size="count(*)"))
        .filter("size > 1")
        .drop("size")
    )
    entries = entries.join(computed_for_lookup(hot_buckets), "bucket", "left")
    salted = entries.withColumn(
        "meeting", expr("IF(scout IS NULL, bucket, xxhash64(bucket, line))")
    )
    aggregates = {
        "lowest": "min(line)",
        "size": "count(*)",
        "shortest": "min(n_words)",
        "longest": "max(n_words)",
    }
    window = Window.partitionBy("meeting")
    with_stats = salted.withColumns(
        {name: expr(sql).over(window) for name, sql in aggregates.items()}
    )
    length_filter = f"longest - shortest <= {_max_edits_sql('longest', min_similarity)}"
    candidates = with_stats.filter(
        f"scout IS NOT NULL OR size > 2 OR size = 2 AND {length_filter}"
    )
    return candidates.selectExpr("bucket", "line", "coalesce(scout, lowest) AS pivot")


def _group_by_document(lines: DataFrame) -> GroupedData:
    """Group lines by the `document` in their `place`.

    A document's lines are spread across partitions, so they are repartitioned before any lists are collected. The
    digest is repeated as the leading grouping key because Spark sorts by a number much faster than by a struct.
    """
    flattened = lines.selectExpr("* EXCEPT (place)", "place.*", "place.document.digest")
    return flattened.repartition("digest").groupBy("digest", "document")


def _collect_kept_line_numbers(
    lines: DataFrame, near_duplicates: DataFrame
) -> DataFrame:
    """Collect the `kept` line numbers for each `document`: first occurrences that are not near-duplicates."""
    flagged = lines.selectExpr("place", "false AS is_surplus").union(
        near_duplicates.selectExpr("place", "true")
    )
    kept_sql = "array_except(collect_list(line_no), collect_list(IF(is_surplus, line_no, NULL)))"
    return _group_by_document(flagged).agg(*named_columns(kept=kept_sql)).drop("digest")


def _encode_lines_as_symbols(docs: DataFrame, locations: DataFrame) -> DataFrame:
    """Encode the `line` at each `place` as `symbols`, one character per word, so `levenshtein` counts word edits.

    Each character holds 19 bits of its word's hash, so two words collide with a probability of about 1 in 500,000.
    """
    requested = _group_by_document(locations).agg(
        *named_columns(line_nos="collect_list(line_no)")
    )
    texts = docs.select(document_key().alias("document"), "text").join(
        requested.hint("shuffle_hash"), "document"
    )
    extract_sql = "transform(line_nos, line_no -> struct(struct(document, line_no) AS place, lines[line_no] AS text))"
    lines = texts.selectExpr(
        f"inline(transform(array(split(text, '\\n')), lines -> {extract_sql})[0])"
    )
    symbols_sql = f"transform(words, word -> hex(xxhash64(word) & {_SYMBOL_BITS}L | {_FIRST_SYMBOL}L))"
    tokenized = lines.distinct().select("place", tokenize_words("text").alias("words"))
    return tokenized.select(
        "place",
        *named_columns(
            line="xxhash64(words)",
            symbols=f"string(unhex(concat_ws('', {symbols_sql})))",
        ),
    )


def _cluster_similar_lines(
    members: DataFrame, encoded: DataFrame, min_similarity: float, crowd: int
) -> DataFrame:
    """Return the `place` and connected `component` of every `line` that shares a bucket.

    Each line is first compared with the pivots of its buckets, which clusters large sets of near-duplicates in linear
    time. After that, only buckets whose non-pivot lines still span several components can add a connection.
    """
    non_pivots = members.filter("line != pivot")
    pivot_edges = _filter_similar_pairs(
        non_pivots.selectExpr("line AS source", "pivot AS target"),
        encoded,
        min_similarity,
    )
    pivot_components = find_connected_components(pivot_edges.select("source", "target"))
    labeled = settled(
        with_component(non_pivots.drop("pivot"), pivot_components, "line")
    )
    unresolved, large_bucket_row_count = checkpoint_with_metric(
        _filter_unresolved_buckets(labeled), f"count_if(size > {crowd})"
    )
    small_buckets = unresolved.filter(f"size <= {crowd}")
    pairs = (
        _as_edge_endpoint(small_buckets, "source")
        .join(_as_edge_endpoint(small_buckets, "target"), "bucket")
        .filter("source_group > target_group")
    )
    # Keep only the few unresolved lines, because every later comparison shuffles the table it reads them from.
    unresolved_lines = settled(
        encoded.select("line", "symbols").join(
            unresolved.select("line"), "line", "left_semi"
        )
    )
    component_edges = _link_components(pairs, unresolved_lines, min_similarity)
    if large_bucket_row_count:
        component_edges = component_edges.union(
            _link_large_buckets(
                unresolved.filter(f"size > {crowd}"), unresolved_lines, min_similarity
            )
        )
    merged_components = find_connected_components(component_edges)
    return with_component(
        with_component(encoded.select("line", "place"), pivot_components, "line"),
        merged_components,
        "component",
    )


def _filter_similar_pairs(
    pairs: DataFrame, encoded: DataFrame, min_similarity: float
) -> DataFrame:
    """Keep the pairs whose `source` and `target` lines meet the similarity threshold."""
    pairs = pairs.distinct()
    for side in ("source", "target"):
        pairs = lookup(
            pairs,
            encoded.selectExpr("line", f"symbols AS {side}_symbols"),
            {"line": side},
            "inner",
        )
    max_edits = _max_edits_sql(
        "greatest(length(source_symbols), length(target_symbols))", min_similarity
    )
    return pairs.filter(
        f"levenshtein(source_symbols, target_symbols, {max_edits}) >= 0"
    )


def _link_components(
    pairs: DataFrame, encoded: DataFrame, min_similarity: float
) -> DataFrame:
    """Return an edge between the two components of each similar pair of lines."""
    similar_pairs = _filter_similar_pairs(
        pairs.select("source", "target", "source_group", "target_group"),
        encoded,
        min_similarity,
    )
    return similar_pairs.selectExpr("source_group AS source", "target_group AS target")


def _as_edge_endpoint(df: DataFrame, side: str, *extra_columns: str) -> DataFrame:
    return df.selectExpr(
        "bucket", f"line AS {side}", f"component AS {side}_group", *extra_columns
    )


def _link_large_buckets(
    large_buckets: DataFrame, encoded: DataFrame, min_similarity: float
) -> DataFrame:
    """Return edges that connect the same components as an all-pairs comparison within each bucket would.

    Each bucket is split into sub-buckets by its lines' rarest words. Lines are first compared with their sub-bucket's
    pivot, the line with the fewest rarer words. Those still in different components are then compared pairwise.
    """
    sub_buckets = settled(_split_by_rare_words(large_buckets, encoded, min_similarity))
    sub_buckets = settled(
        _filter_unresolved_buckets(
            sub_buckets, pivot="min(struct(rarer, line, component))"
        )
    )
    pivot_pairs = _as_edge_endpoint(
        sub_buckets, "source", "pivot.line AS target", "pivot.component AS target_group"
    )
    pivot_edges = settled(
        _link_components(
            pivot_pairs.filter("source_group != target_group"), encoded, min_similarity
        )
    )
    non_pivots = with_component(
        sub_buckets.filter("line != pivot.line").drop("pivot", "size"),
        find_connected_components(pivot_edges),
        "component",
    )
    return pivot_edges.union(
        _link_components(
            _cross_component_candidates(settled(non_pivots), min_similarity),
            encoded,
            min_similarity,
        )
    )


def _split_by_rare_words(
    large_buckets: DataFrame, encoded: DataFrame, min_similarity: float
) -> DataFrame:
    """Assign each line to one sub-bucket per rare word, with `n_words` and the word's rank in the line (`rarer`).

    This is prefix filtering. An edit removes at most one word from a line, so in each of two similar lines, the number
    of words rarer than their rarest shared word cannot exceed that line's edit limit. Each repeated occurrence of a
    word counts as a separate word.
    """
    lines = encoded.join(large_buckets.select("line"), "line", "left_semi").selectExpr(
        "line", "binary(symbols) AS bytes"
    )
    offsets = lines.withColumn("start", expr("explode(sequence(1, length(bytes), 4))"))
    counts = offsets.groupBy(
        "line", expr("xxhash64(substr(bytes, start, 4)) AS word")
    ).count()
    occurrences = counts.selectExpr(
        "line", "word", "explode(sequence(1, count)) AS occurrence"
    )
    words = occurrences.selectExpr("line", "xxhash64(word, occurrence) AS word")
    with_frequency = lookup(
        words,
        words.groupBy("word").agg(*named_columns(uses="count(*)")),
        ["word"],
        "inner",
    )
    ranked = with_frequency.groupBy("line").agg(
        *named_columns(words="sort_array(collect_list(struct(uses, word))).word")
    )
    prefix_sql = f"posexplode(slice(words, 1, {_max_edits_sql('size(words)', min_similarity)} + 1)) AS (rarer, word)"
    sub_buckets = large_buckets.drop("size").join(
        ranked.selectExpr("line", "size(words) AS n_words", prefix_sql), "line"
    )
    return sub_buckets.withColumn("bucket", xxhash64("bucket", "word")).drop("word")


def _cross_component_candidates(
    sub_buckets: DataFrame, min_similarity: float
) -> DataFrame:
    """Return pairs of lines that share a sub-bucket, are in different components and pass the positional filter.

    The filter requires enough words to remain from the sub-bucket's word onwards. Only lines outside a sub-bucket's
    largest component are used as sources, which avoids self-joining a large cluster of near-duplicates.
    """
    component_sizes = sub_buckets.groupBy("bucket", "component").count()
    aggregates = named_columns(
        largest="max(struct(count, component)).component",
        shares=f"sum(count) DIV {_LINES_PER_SALT} + 1",
    )
    unresolved = (
        component_sizes.groupBy("bucket")
        .agg(*aggregates, count("*").alias("groups"))
        .filter("groups > 1")
    )
    members = settled(
        lookup(sub_buckets, unresolved.drop("groups"), ["bucket"], "inner")
    )
    outside_largest = members.filter("component != largest")
    sources = _as_edge_endpoint(
        outside_largest,
        "source",
        "largest",
        "n_words",
        "rarer",
        "explode(sequence(0, shares - 1)) AS share",
    )
    targets = _as_edge_endpoint(
        members,
        "target",
        "struct(n_words, rarer) AS other",
        "pmod(line, shares) AS share",
    )
    pairs = lookup(sources, targets, ["bucket", "share"], "inner")
    max_length = "greatest(n_words, other.n_words)"
    max_overlap = "least(n_words - rarer, other.n_words - other.rarer)"
    positional_filter = (
        f"{max_length} - {max_overlap} <= {_max_edits_sql(max_length, min_similarity)}"
    )
    return pairs.filter("target_group = largest OR source_group > target_group").filter(
        positional_filter
    )


def _filter_unresolved_buckets(members: DataFrame, **aggregates: str) -> DataFrame:
    """Keep the rows of buckets that span several components, adding the bucket `size` and any extra aggregates."""
    aggregates = named_columns(
        size="count(*)", mixed="min(component) != max(component)", **aggregates
    )
    return lookup(
        members,
        members.groupBy("bucket").agg(*aggregates).filter("mixed").drop("mixed"),
        ["bucket"],
        "inner",
    )


def _max_edits_sql(word_count_sql: str, min_similarity: float) -> str:
    return f"int(floor(({word_count_sql}) * (1 - {min_similarity}BD)))"


def _remove_duplicate_lines(docs: DataFrame, kept_lines: DataFrame) -> DataFrame:
    """Remove from each document the lines that contain words and are not listed in `kept_lines`."""
    n_lines = (
        "IF(text != '', octet_length(text) - octet_length(replace(text, '\\n')) + 1, 0)"
    )
    keyed = docs.select(
        *named_columns(
            document=document_key(),
            n_lines=n_lines,
            row=struct(*map(quoted, docs.columns)),
        )
    )
    joined = keyed.join(kept_lines.hint("shuffle_hash"), "document", "left").selectExpr(
        "*",
        "IF(n_lines > coalesce(array_size(kept), 0), split(row.text, '\\n'), array()) AS lines",
    )
    line_numbers = expr("transform(lines, (line, line_no) -> line_no)")
    removal_candidates = array_except(line_numbers, expr("coalesce(kept, array())"))
    joined = joined.withColumn(
        "removed",
        F.filter(removal_candidates, lambda line_no: col("lines")[line_no].rlike(WORD)),
    )
    remaining = transform(
        array_except(line_numbers, "removed"), lambda line_no: col("lines")[line_no]
    )
    text = when(size("removed") > 0, array_join(remaining, "\n")).otherwise(
        col("row.text")
    )
    passthrough = {name: f"row.{quoted(name)}" for name in docs.columns}
    return joined.select(
        *named_columns(
            **passthrough
            | {"text": text, "n_lines": "n_lines", "removed_lines": "removed"}
        )
    )
