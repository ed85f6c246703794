"""Group rare spelling variants under their canonical spelling, using only built-in Spark functions.

Words at edit distance 1 are found using asymmetric q-chunks (Qin, Wang, Lu, Xiao and Lin, 2011). The shorter or
equal-length word is split into two disjoint chunks, and a single edit leaves one of them intact. That chunk is then a
positional q-gram of the other word, offset by at most one position.

Common prefixes and suffixes produce skewed buckets. Words that share one must have their edit in the other half, so
instead of self-joining an oversized bucket, that half is recursively split into two chunks. No pairs are lost.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, lit, regexp_extract_all

from skyledger.functions.base import named_columns
from skyledger.llm.steps import settled, checkpoint_with_metric, materialize_to_parquet
from skyledger.operators.columns import union_by_name
from skyledger.operators.lookup import lookup
from skyledger.runtime.files import working_folder
from skyledger.runtime.measures import observe_metric
from skyledger.runtime.scratch import get_checkpoint_dir

# Latin-1 letters. The range also includes the multiplication and division signs.
LETTER_RUN = r"[a-zA-ZÀ-ÿ]+"
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def word_occurrences(docs: DataFrame, pattern: str = LETTER_RUN) -> DataFrame:
    """Return `doc_id` and `word` for every match of `pattern`, with A-Z lowercased. Null texts produce no rows."""
    matches = docs.select(
        "doc_id", explode(regexp_extract_all("text", lit(pattern), 0)).alias("run")
    )
    # Use lower() where it is equivalent to translate(), since it is several times faster.
    can_use_lower = "octet_length(run) = length(run) OR lower(run) = run"
    lowercase_expr = f"IF({can_use_lower}, lower(run), translate(run, '{_CAPITALS}', '{_CAPITALS.lower()}'))"
    return matches.select("doc_id", *named_columns(word=lowercase_expr))


def group_spellings(
    occurrences: DataFrame,
    min_length: int = 5,
    min_count: int = 3,
    dominance: float = 2,
    pairs_per_word: int = 16,
) -> DataFrame:
    """Return one row per distinct `word` with at least `min_length` code points and `min_count` occurrences (`n`).

    `n_near` counts its neighbors: qualifying words that differ by one inserted, deleted or substituted code point.
    `form` is the most frequent neighbor (smallest in code-point order on a tie), provided it is at least `dominance`
    times as frequent as the word, and `form_n` is its count. `root` is the canonical spelling reached by following
    `form` transitively; a word without a `form` is its own root.

    Duplicate rows are all counted, null words and other columns are ignored, and empty input gives empty output. Words
    may be of any length. See `find_one_edit_pairs` for `pairs_per_word`.
    """
    if dominance <= 1:
        raise ValueError(
            f"A form must be commoner than its variant, so the dominance cannot be {dominance}"
        )
    counts = occurrences.groupBy("word").agg(*named_columns(n="count(*)"))
    # A single predicate prevents the length filter being pushed below the aggregate, which would compute words twice.
    words = settled(
        counts.filter(f"IF(length(word) >= {min_length}, n, -1) >= {max(min_count, 0)}")
    )
    directed_pairs = find_one_edit_pairs(words, pairs_per_word).selectExpr(
        "stack(2, one, other, other, one) AS (own, near)"
    )
    neighbor_stats = directed_pairs.groupBy("own.word").agg(
        *named_columns(n_near="count(*)", best="min(struct(-near.n AS n, near.word))")
    )
    is_dominant = f"-best.n >= {dominance} * n"
    form_cols = named_columns(
        form=f"IF({is_dominant}, best.word, NULL)",
        form_n=f"IF({is_dominant}, -best.n, NULL)",
    )
    forms_df = words.join(neighbor_stats, "word", "left").select(
        "word", "n", *named_columns(n_near="coalesce(n_near, 0)"), *form_cols
    )
    forms_df = settled(forms_df)
    resolved_df = forms_df.join(_resolve_roots(forms_df), "word", "left")
    return resolved_df.selectExpr(
        "word", "form", "coalesce(root, word) AS root", "n", "n_near", "form_n"
    )


def find_one_edit_pairs(words: DataFrame, pairs_per_word: int = 16) -> DataFrame:
    """Return the distinct row pairs (`one`, `other`) whose `word` values are at edit distance exactly 1.

    A bucket is self-joined once it yields at most `pairs_per_word` pairs per word, or once the edit is narrowed to a
    single position, where the alphabet bounds the bucket size. This setting affects performance only, not the result.
    """
    roles_expr = "stack(3, true, 0, false, 0, false, 1) AS (is_chunked, extra)"
    initial_span = ("0 AS start", "length(row.word) - extra AS stop")
    entries = words.selectExpr("struct(*) AS row", roles_expr).selectExpr(
        "*", *initial_span
    )
    return settled(
        union_by_name(
            _pairs_by_depth(entries.filter("stop >= 0"), pairs_per_word)
        ).distinct()
    )


def _pairs_by_depth(entries: DataFrame, pairs_per_word: int) -> Iterator[DataFrame]:
    """Yield the verified pairs at each split depth. Oversized buckets are split again in the next iteration."""
    spark = entries.sparkSession
    is_oversized = f"width > 1 AND chunks * grams > {pairs_per_word} * (chunks + grams)"
    size_aggs = named_columns(
        chunks="count_if(is_chunked)",
        grams="count_if(NOT is_chunked)",
        width="max(stop - start)",
    )
    with working_folder(spark, get_checkpoint_dir(spark), "chunks") as work_dir:
        depth, remaining = 0, True
        while remaining:
            signatures = _signatures(entries)
            # Every word also appears as a gram in its own chunks' buckets, so a single gram is only a self-match.
            buckets = (
                signatures.groupBy("bucket")
                .agg(*size_aggs)
                .filter("chunks > 0 AND grams > 1")
            )
            flagged_df = signatures.join(
                buckets.selectExpr("bucket", f"{is_oversized} AS crowded").hint(
                    "shuffle_hash"
                ),
                "bucket",
            )
            flagged_df, get_remaining = observe_metric(flagged_df, "count_if(crowded)")
            flagged_df, remaining, depth = (
                materialize_to_parquet(flagged_df, f"{work_dir}/{depth}"),
                get_remaining(),
                depth + 1,
            )
            yield settled(_verify_candidate_pairs(flagged_df.filter("NOT crowded")))
            entries = flagged_df.filter("crowded")


def _signatures(entries: DataFrame) -> DataFrame:
    """Split the edit span from `start` to `stop` in half, and emit one row with each half as the chunk.

    Positions refer to the chunked word; the other word is `extra` characters longer. Only its positional q-grams within
    one position of the chunk can match: the shift is 0 before the edit and the length difference after it. The `bucket`
    hash also covers the text matched by earlier splits, and the other half becomes the new edit span.
    """
    midpoint = "shiftright(start + stop, 1)"
    halves = f"stack(2, start, {midpoint}, 0, {midpoint}, stop, {midpoint}, stop, extra, start, {midpoint})"
    matched_hash = "xxhash64(length(row.word) - extra, left(row.word, start), substr(row.word, stop + extra + 1))"
    split_df = entries.selectExpr(
        "row",
        "is_chunked",
        "extra",
        f"{matched_hash} AS matched",
        f"{halves} AS (place, limit, shift, start, stop)",
    )
    gram = "substr(row.word, place + shift + 1, limit - place)"
    bucket = f"xxhash64(matched, place, start, stop, {gram}) AS bucket"
    return split_df.selectExpr("row", "is_chunked", "extra", "start", "stop", bucket)


def _verify_candidate_pairs(entries: DataFrame) -> DataFrame:
    chunks = entries.filter("is_chunked").selectExpr("bucket", "row AS one")
    grams = entries.filter("NOT is_chunked").selectExpr(
        "bucket", "extra", "start", "stop", "row AS other"
    )
    edit_spans = "substr(one.word, start + 1, stop - start), substr(other.word, start + 1, stop - start + extra)"
    is_one_edit = (
        f"(extra = 1 OR one.word < other.word) AND levenshtein({edit_spans}, 1) = 1"
    )
    return grams.join(chunks, "bucket").filter(is_one_edit).select("one", "other")


def _resolve_roots(words: DataFrame) -> DataFrame:
    """Resolve the `root` of each `word` that has a `form` by pointer jumping. Chains are acyclic, so this terminates."""
    links = words.filter("form IS NOT NULL").selectExpr("word", "form AS root")
    while True:
        joined_df = lookup(links, links.toDF("root", "further"), ["root"])
        joined_df, n_updated = checkpoint_with_metric(joined_df, "count(further)")
        links = joined_df.selectExpr("word", "coalesce(further, root) AS root")
        if not n_updated:
            return links
