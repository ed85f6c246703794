"""Test line deduplication against a brute-force pairwise comparison of lines."""

import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import pytest
import xxhash

from skyledger.llm import queries
from skyledger.llm.line_dedup import (
    _cross_component_candidates,
    _find_candidate_buckets,
    dedupe_lines,
)
from skyledger.llm.line_sketches import LineSketch
from skyledger.sources.tables import read_table
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    find_connected_components,
    sort_rows,
    generate_words,
    generate_text,
)

# Use enough single-feature blocks that lines with any feature in common share a bucket.
HIGH_RECALL_OPTIONS = {"sketch": LineSketch(blocks=256, votes=(1,)), "crowd": 1000}


def tokenize_words(line):
    return tuple(re.findall(r"\w+", line.lower()))


def word_edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_word in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_word in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_word != right_word),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def reference_line_dedup(rows, percent=80):
    first_seen = {}
    for doc_id, text in sorted(rows):
        for line_no, line in enumerate(text.split("\n")):
            first_seen.setdefault(tokenize_words(line), (doc_id, line_no))
    multisets = {
        words: {
            (word, n) for word, count in Counter(words).items() for n in range(count)
        }
        for words in first_seen
    }

    def is_near_duplicate(left, right):
        max_length = max(len(left), len(right))
        max_edits = max_length * (100 - percent) // 100
        # Each word missing from the other line costs an edit, so this lower bound prunes most pairs cheaply.
        return (
            max_length - len(multisets[left] & multisets[right]) <= max_edits
            and word_edit_distance(left, right) <= max_edits
        )

    retained = {
        min(map(first_seen.get, component))
        for component in find_connected_components(
            filter(None, first_seen), is_near_duplicate
        ).values()
    }
    for doc_id, text in rows:
        lines = list(enumerate(text.split("\n")))
        removed = [
            line_no
            for line_no, line in lines
            if tokenize_words(line) and (doc_id, line_no) not in retained
        ]
        yield doc_id, "\n".join(
            line for line_no, line in lines if line_no not in removed
        ), removed


def generate_mutated_lines(seed):
    """Generate lines by swapping, replacing or dropping a few words of a randomly chosen earlier line."""
    rng = random.Random(seed)
    lines = [generate_words(30, seed)]
    for step in range(60):
        words = list(rng.choice(lines))
        for _ in range(rng.randint(1, 4)):
            i, j = rng.sample(range(len(words)), 2)
            words[i], words[j] = words[j], words[i]
        if step % 3 == 0:
            words[i : i + 1] = rng.choice([[], [f"new{step}"]])
        lines.append(words)
    return [" ".join(words) for words in lines]


@pytest.mark.parametrize("percent", [80, 60, 40])
def test_dedup_matches_brute_force(documents, percent):
    lines = [
        *generate_mutated_lines(1),
        *generate_mutated_lines(2),
        *(generate_text(n % 9, n) for n in range(60)),
        *["Read more!"] * 90,
    ]
    random.Random(0).shuffle(lines)
    rows = [(n, "\n".join(lines[n::40])) for n in range(40)]
    result_df = dedupe_lines(documents(rows), percent / 100, **HIGH_RECALL_OPTIONS)
    assert collect_sorted_rows(result_df, "doc_id", "text", "removed_lines") == list(
        reference_line_dedup(rows, percent)
    )


def test_removes_lines_at_similarity_threshold_and_keeps_lines_below_it(documents):
    rows, expected = [], []
    for length in [*range(5, 31), 60, 120, 250]:
        for kind in ("replaced", "dropped", "repetitive", "too far"):
            n = len(rows)
            words = [
                f"w{n}x{position % 2 if kind == 'repetitive' else position}"
                for position in range(length)
            ]
            edited = list(words)
            # Spacing the edits apart changes the most n-grams.
            for position in [*range(2, length // 5 * 5, 5), *[0] * (kind == "too far")]:
                edited[position] = "" if kind == "dropped" else f"new{n}x{position}"
            rows.append((n, f"{' '.join(words)}\n{' '.join(edited)}"))
            expected.append((n, [] if kind == "too far" else [1]))
    assert (
        collect_sorted_rows(
            dedupe_lines(documents(rows), **HIGH_RECALL_OPTIONS),
            "doc_id",
            "removed_lines",
        )
        == expected
    )


def reference_buckets(words, sketch):
    def hash_tokens(*tokens):
        digest = 42
        for token in tokens:
            digest = xxhash.xxh64_intdigest(token.encode(), digest)
        return digest

    features = {
        hash_tokens(*words[n : n + 1 + (len(word.encode()) <= 3)])
        for n, word in enumerate(words)
    }
    hash_ring = sorted(features, key=lambda feature: feature ^ 2**63)
    for block in range(sketch.blocks):
        start = sum(
            feature ^ 2**63 < 2**64 * block // sketch.blocks for feature in hash_ring
        )
        block_features = [
            hash_ring[(start + n % max(3, int(len(hash_ring) * 0.6))) % len(hash_ring)]
            for n in range(len(sketch.votes))
        ]
        bit_weights = [
            sum(
                weight * (feature >> bit & 1)
                for weight, feature in zip(sketch.votes, block_features)
            )
            for bit in range(32)
        ]
        yield block_features[0] ^ sum(
            1 << bit for bit in range(32) if 2 * bit_weights[bit] > sum(sketch.votes)
        )


@pytest.mark.parametrize(
    "sketch", [LineSketch(), LineSketch(blocks=3, votes=(2, 4, 1, 3))]
)
def test_buckets_match_weighted_simhash_reference(table, sketch):
    lines = [
        (n, [word[: 2 + len(word) * (n % 3)] for word in generate_words(n, n)])
        for n in range(1, 40)
    ]
    actual = collect_sorted_rows(
        sketch.with_buckets(table("n int, words array<string>", lines))
    )
    assert [{bucket % 2**64 for bucket in buckets} for _, buckets in actual] == [
        set(reference_buckets(words, sketch)) for _, words in lines
    ]


def test_collapses_large_cluster_and_finds_duplicates_among_templated_lines(documents):
    line = generate_words(40, seed=1)
    template = generate_text(60, seed=2)
    variants = [
        " ".join([*line[: n % 40], f"variant{n}", *line[n % 40 + 1 :]])
        for n in range(3000)
    ]
    templated = [
        f"{template} {' '.join(f'field{n}x{position}' for position in range(20))}"
        for n in range(3000)
    ]
    texts = [*variants, *templated, *(f"{text} again" for text in templated[:100])]
    removed = collect_sorted_rows(
        dedupe_lines(documents(list(enumerate(texts)))).filter("text = ''"), "doc_id"
    )
    assert removed == [(n,) for n in [*range(1, 3000), *range(6000, 6100)]]


@pytest.mark.parametrize(("percent", "crowd"), [(80, 12), (60, 1)])
def test_oversized_buckets_miss_no_duplicates(documents, percent, crowd):
    # The synthetic vocabulary is so small that every bucket is oversized and no word is rare.
    rng = random.Random(percent)
    vocabulary = ["north", "south", "east", "west", "wait", "turn"]
    lines = [rng.choices(vocabulary, k=rng.randint(9, 20)) for _ in range(200)]
    for words in lines[:150]:
        edited = list(words)
        for _ in range(len(words) * (100 - percent) // 100):
            position = rng.randrange(len(edited))
            edited[position : position + rng.randint(0, 1)] = rng.choices(
                vocabulary, k=rng.randint(0, 1)
            )
        lines.append(edited)
    rows = list(enumerate(map(" ".join, lines)))
    result_df = dedupe_lines(
        documents(rows), percent / 100, LineSketch(blocks=16, votes=(1,)), crowd
    )
    assert collect_sorted_rows(result_df, "doc_id", "text", "removed_lines") == list(
        reference_line_dedup(rows, percent)
    )


def test_bucket_split_across_tasks_yields_each_cross_component_pair_once(table):
    # Enough lines for three splits: one large component, twenty five-line components, and a hundred singletons.
    components = {
        line: -1 if line < 0 else line // 5 if line < 100 else line
        for line in range(-400, 200)
    }
    rows = [(7, line, component, 10, 0) for line, component in components.items()]
    members_df = table(
        "bucket long, line long, component long, n_words int, rarer int", rows
    )
    pairs = (
        _cross_component_candidates(members_df, 0.8)
        .select("source", "target")
        .toArrow()
        .to_pydict()
    )
    expected = [
        [left, right]
        for left, right in combinations(components, 2)
        if components[left] != components[right]
    ]
    assert sorted(map(sorted, zip(*pairs.values()))) == expected


def test_buckets_are_shuffled_once_and_skewed_bucket_is_spread_across_partitions(
    table, configure, capsys
):
    configure(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    skewed_rows = [(line, 10, [-1, line + 2000]) for line in range(-2000, 2000)]
    lengths = {-2: [10, 12], -3: [10, 13], -4: [10, 20, 30], -5: [3, 3]}
    small_bucket_rows = [
        (-bucket * 5000 + n, length, [bucket])
        for bucket in lengths
        for n, length in enumerate(lengths[bucket])
    ]
    members_df = _find_candidate_buckets(
        table(
            "line long, n_words int, buckets array<long>",
            skewed_rows + small_bucket_rows,
        ),
        0.8,
    )
    members_df.explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1
    actual = collect_sorted_rows(
        members_df.selectExpr("bucket", "line", "pivot", "spark_partition_id() AS task")
    )
    expected = sorted(
        (buckets[0], line)
        for line, _, buckets in skewed_rows + small_bucket_rows
        if buckets[0] in (-1, -2, -4)
    )
    assert sorted((bucket, line) for bucket, line, _, _ in actual) == expected
    pivots = {(bucket, pivot) for bucket, _, pivot, _ in actual}
    assert len(pivots) == 3 and pivots <= set(expected)
    assert (
        max(Counter(partition_id for *_, partition_id in actual).values())
        < len(skewed_rows) / 3
    )


def test_tokenizes_unspaced_scripts_by_character(documents):
    line = (
        "2024年の春から東京と大阪を結ぶ新しい夜行列車が毎日運行されることになりました"
    )
    result_df = dedupe_lines(
        documents([(1, line), (2, line.replace("春", "秋")), (3, "low: 5\nlow: -5")])
    )
    assert collect_sorted_rows(result_df, "doc_id", "removed_lines") == [
        (1, []),
        (2, [0]),
        (3, [1]),
    ]


def test_dedup_matches_hand_computed_example(documents):
    passage = generate_text(20_000, seed=3)
    rows = [
        (1, f"All rights reserved.\n\n---\n{passage}\nall  RIGHTS, reserved\r"),
        (2, f"My own line\n\n---\n{passage} and two more\n"),
        (3, "All rights reserved"),
        (None, "My own line!"),
    ]
    assert collect_sorted_rows(
        dedupe_lines(documents(rows)), "doc_id", "text", "n_lines", "removed_lines"
    ) == [
        (None, "", 1, [0]),
        (1, f"All rights reserved.\n\n---\n{passage}", 5, [4]),
        (2, "My own line\n\n---\n", 5, [3]),
        (3, "", 1, [0]),
    ]


def test_preserves_edge_case_rows_and_extra_columns(documents):
    docs_df = documents(EDGE_CASE_ROWS)
    added_columns = ("n_lines", "removed_lines")
    assert collect_sorted_rows(
        dedupe_lines(docs_df).drop(*added_columns)
    ) == collect_sorted_rows(docs_df.drop(*added_columns))
    assert dedupe_lines(documents([])).collect() == []


def test_query_removes_duplicates_and_retains_most_distinct_lines(spark, lake):
    texts = dict(
        collect_sorted_rows(read_table(spark, lake, "documents"), "doc_id", "text")
    )
    result = sort_rows(
        queries.deduplicated_lines(spark, lake).select("doc_id", "text").collect()
    )
    before = {
        tokenize_words(line) for text in texts.values() for line in text.split("\n")
    } - {()}
    after = [
        words
        for _, text in result
        for line in text.split("\n")
        if (words := tokenize_words(line))
    ]
    assert [doc_id for doc_id, _ in result] == list(texts)
    assert (
        len(after) == len(set(after))
        and set(after) < before
        and len(after) > 0.95 * len(before)
    )


def find_similar_pairs(lines):
    """Yield all pairs of lines with a similarity of at least 0.8, using prefix filtering.

    An edit removes at most one word, so a similar line must contain one of the `max_edits + 1` rarest words.
    """
    line_freq = Counter(word for line in lines for word in set(line))
    inverted_index = defaultdict(list)
    for line in lines:
        for word in set(line):
            inverted_index[word].append(line)
    for line in lines:
        max_edits, word_set = len(line) // 5, set(line)
        for candidate in {
            candidate
            for word in sorted(word_set, key=line_freq.get)[: max_edits + 1]
            for candidate in inverted_index[word]
        }:
            if (
                (len(line) - max_edits, ())
                < (len(candidate), candidate)
                < (len(line), line)
            ):
                if (
                    len(word_set.difference(candidate)) <= max_edits
                    and word_edit_distance(line, candidate) <= max_edits
                ):
                    yield line, candidate


def test_query_reaches_90_percent_recall_with_no_false_positives(spark, lake):
    def collect_distinct_lines(docs_df):
        return {
            tokenize_words(line)
            for (text,) in docs_df.select("text").collect()
            for line in text.split("\n")
        } - {()}

    before = collect_distinct_lines(read_table(spark, lake, "documents"))
    after = collect_distinct_lines(queries.deduplicated_lines(spark, lake))
    pairs = set(find_similar_pairs(before))
    components = find_connected_components(
        {line for pair in pairs for line in pair},
        lambda *pair: pair in pairs or pair[::-1] in pairs,
    )
    assert (
        len(pairs) > 100
        and before - after <= components.keys()
        and all(component & after for component in components.values())
    )
    # A pair counts towards recall only if its whole component is reduced to one line.
    assert sum(len(components[line] & after) == 1 for line, _ in pairs) >= 0.9 * len(
        pairs
    )
