"""Toxicity scoring for deobfuscated text.

The classifier is a noisy-OR model over cues (words and word prefixes): each cue in a text has an independent
probability of making it toxic. One insult therefore counts as much in a long text as in a short one. Cues and their
probabilities are learned from labelled texts only; there is no built-in word list.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, desc, expr, xxhash64

from skyledger.functions.base import named_columns
from skyledger.llm.batches import (
    flatten_bytes,
    from_bytes,
    split_lowercase_words,
    prefix_sums,
    slice_by_bytes,
    with_text_columns,
)
from skyledger.llm.deobfuscation import CharacterModel
from skyledger.llm.steps import document_key, settled, checkpoint_with_metric
from skyledger.operators.dedupe import top_n_per_key

THRESHOLD = 0.5
STEM_LENGTHS = range(4, 10)
# Minimum log-likelihood ratio, in nats, for a cue to be considered associated with toxic texts.
_MIN_EVIDENCE = 8.0
_EM_STEPS = 10
# Smoothing: add half a non-toxic text to every cue's count so that no probability reaches 1.
_PRIOR_CLEAN = 0.5

_KEEP_LETTERS = np.array(
    [byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)],
    np.uint8,
)
_WIDE_PUNCTUATION = "¡¿«»‘’‚“”„…–—\N{NO-BREAK SPACE}"


@dataclass(frozen=True)
class ToxicityModel:
    """Noisy-OR toxicity classifier.

    `chances` maps each cue to its probability, where `stem*` matches any longer word with that prefix. `leak` is the
    probability that a text with no cues is toxic.
    """

    characters: CharacterModel
    chances: dict[str, float]
    leak: float

    @classmethod
    def fit(
        cls, docs: DataFrame, labels: DataFrame, max_examples: int = 20_000
    ) -> "ToxicityModel":
        """Fit the character model on all `docs`, and the cues on at most `max_examples` labelled documents.

        `labels` has `doc_id` and `toxic` columns; rows with a null in either are ignored. An id is toxic if any of its
        labels is, and texts are deduplicated by id. Without toxic examples, no text is classified as toxic.
        """
        character_model = CharacterModel.fit(docs)
        doc_labels = (
            labels.select("doc_id", "toxic")
            .dropna()
            .groupBy("doc_id")
            .agg(*named_columns(toxic="max(int(toxic)) > 0"))
        )
        shuffled_labels = doc_labels.join(
            docs.select("doc_id"), "doc_id", "left_semi"
        ).orderBy(xxhash64("doc_id"))
        texts = docs.select("doc_id", "text").join(
            broadcast(shuffled_labels.limit(max_examples)), "doc_id"
        )
        restored = character_model.with_restored_text(
            top_n_per_key(texts, ["doc_id"], [document_key()], 1, "copy")
        )
        examples = settled(restored.selectExpr("restored_text AS text", "toxic"))
        return cls(
            character_model, *_fit_noisy_or(examples, _select_toxic_cues(examples))
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Add `score`, the probability that the whole text is toxic, and the `cues` found in the deobfuscated text.

        Only the text column is read. Null or empty texts get the leak probability, duplicate rows get the same score,
        and an empty input gives an empty output.
        """
        character_model = self.characters
        cues = pa.array(list(self.chances), pa.string())
        cue_log_clean_probs = np.log1p(-np.array(list(self.chances.values())))
        leak = self.leak

        def score_batch(texts: pa.Array) -> list[pa.Array]:
            matches = _find_cues(character_model.restore(texts), cues)
            text_ids = pc.list_parent_indices(matches).to_numpy()
            log_clean_probs = np.bincount(
                text_ids, cue_log_clean_probs[matches.values.to_numpy()], len(texts)
            )
            matched_cues = pa.ListArray.from_arrays(
                matches.offsets, cues.take(matches.values)
            )
            return [pa.array(1 - (1 - leak) * np.exp(log_clean_probs)), matched_cues]

        return with_text_columns(docs, "score double, cues array<string>", score_batch)


def _select_toxic_cues(examples: DataFrame) -> dict[str, float]:
    """Return the log-likelihood ratio of each cue whose association with toxic texts exceeds chance and text length effects."""
    partial_counts = examples.mapInArrow(
        _count_cues, "cue string, toxic long, seen long"
    )
    counts = partial_counts.groupBy("cue").agg(
        *named_columns(toxic="sum(toxic)", seen="sum(seen)")
    )
    counts, base_rate = checkpoint_with_metric(
        counts, "(coalesce(sum(toxic), 0) + 1) / (coalesce(sum(seen), 0) + 2)"
    )
    evidence_expr = (
        f"toxic * ln(toxic / seen / {base_rate}D)"
        f" + coalesce((seen - toxic) * ln((1 - toxic / seen) / (1 - {base_rate}D)), 0)"
    )
    candidates = counts.filter(f"toxic > seen * {max(base_rate, 0.5)}D").withColumn(
        "evidence", expr(evidence_expr)
    )
    significant = (
        candidates.filter(col("evidence") >= _MIN_EVIDENCE)
        .orderBy(desc("evidence"), "cue")
        .collect()
    )

    # Drop stems dominated by a single longer cue: they would only add false positives on words with the same prefix.
    max_toxic_by_stem = defaultdict(int)
    for row in significant:
        for stem in {f"{row.cue[:length]}*" for length in STEM_LENGTHS} - {row.cue}:
            max_toxic_by_stem[stem] = max(max_toxic_by_stem[stem], row.toxic)
    return {
        row.cue: row.evidence
        for row in significant
        if max_toxic_by_stem[row.cue] < 0.9 * row.toxic
    }


def _fit_noisy_or(
    examples: DataFrame, evidence: dict[str, float]
) -> tuple[dict[str, float], float]:
    """Estimate the cue and leak probabilities by expectation maximisation.

    Responsibility for a toxic text is assigned to its cues in proportion to their probabilities.
    """
    cues = pa.array(list(evidence), pa.string())
    matches = with_text_columns(
        examples, "cues array<int>", lambda texts: [_find_cues(texts, cues)]
    )
    patterns = (
        matches.groupBy("cues")
        .agg(*named_columns(toxic="count_if(toxic)", seen="count(*)"))
        .orderBy("cues")
        .toArrow()
    )
    pattern_cues = patterns["cues"].combine_chunks()
    pattern_ids = pc.list_parent_indices(pattern_cues).to_numpy()
    cue_ids = pattern_cues.flatten().to_numpy()
    toxic_counts = patterns["toxic"].to_numpy()
    total_counts = patterns["seen"].to_numpy()

    smoothed_counts = (
        np.bincount(cue_ids, total_counts[pattern_ids], len(cues)) + _PRIOR_CLEAN
    )
    cue_probs = (
        0.9 * np.array(list(evidence.values())) / max(evidence.values(), default=1)
    )
    leak = 0.01
    for _ in range(_EM_STEPS):
        clean_probs = np.exp(
            np.bincount(pattern_ids, np.log1p(-cue_probs[cue_ids]), len(pattern_cues))
        ) * (1 - leak)
        weights = toxic_counts / np.maximum(1 - clean_probs, 1e-12)
        cue_probs = (
            cue_probs
            * np.bincount(cue_ids, weights[pattern_ids], len(cues))
            / smoothed_counts
        )
        leak = (leak * weights.sum() + 0.01) / (total_counts.sum() + 1)
    return dict(zip(evidence, cue_probs.tolist())), float(leak)


def _extract_word_forms(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, list[tuple[np.ndarray, pa.Array]]]:
    """Return each token's text index, each token's index among the distinct words, and the word forms.

    The forms are (word indices, cue strings) pairs: one for whole words, then one per stem length.
    """
    data, offsets = flatten_bytes(texts)
    tokens, token_offsets = split_lowercase_words(
        from_bytes(_KEEP_LETTERS[data], offsets, pa.string())
    )
    encoded = tokens.dictionary_encode()
    words = pc.utf8_lower(pc.utf8_trim(encoded.dictionary, _WIDE_PUNCTUATION))
    lengths = pc.utf8_length(words).to_numpy()
    forms = [(np.arange(len(words)), words)]
    for length in STEM_LENGTHS:
        longer_word_ids = np.flatnonzero(lengths > length)
        forms.append(
            (
                longer_word_ids,
                pc.utf8_replace_slice(
                    words.take(longer_word_ids), length, 2**31 - 1, "*"
                ),
            )
        )
    return (
        np.repeat(np.arange(len(texts)), np.diff(token_offsets)),
        encoded.indices.to_numpy(),
        forms,
    )


def _find_cues(texts: pa.Array, cues: pa.Array) -> pa.ListArray:
    """Return the sorted indices of the `cues` found in each text."""
    text_ids, word_ids, forms = _extract_word_forms(texts)
    pairs = []
    for form_word_ids, form in forms:
        cue_by_word = np.full(len(forms[0][0]), -1, np.int32)
        cue_by_word[form_word_ids] = pc.index_in(form, cues).fill_null(-1).to_numpy()
        pairs.append(_distinct_pairs(text_ids, cue_by_word[word_ids]))
    pairs = np.sort(np.concatenate(pairs))
    offsets = prefix_sums(np.bincount(pairs >> 32, minlength=len(texts)))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), pairs.astype(np.int32))


def _count_cues(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the toxic and total document frequency of every candidate cue in each batch slice."""
    for examples in (
        batch[rows] for batch in batches for rows in slice_by_bytes(batch["text"])
    ):
        is_toxic = examples["toxic"].to_numpy(zero_copy_only=False)
        text_ids, word_ids, forms = _extract_word_forms(examples["text"])
        for form_word_ids, form in forms:
            encoded = form.dictionary_encode()
            cue_by_word = np.full(len(forms[0][0]), -1, np.int32)
            cue_by_word[form_word_ids] = encoded.indices.to_numpy()
            pairs = _distinct_pairs(text_ids, cue_by_word[word_ids])
            toxic_counts, total_counts = (
                np.bincount(subset.astype(np.int32), minlength=len(encoded.dictionary))
                for subset in (pairs[is_toxic[pairs >> 32]], pairs)
            )
            yield pa.record_batch(
                {"cue": encoded.dictionary, "toxic": toxic_counts, "seen": total_counts}
            )


def _distinct_pairs(text_ids: np.ndarray, cue_ids: np.ndarray) -> np.ndarray:
    """Return the distinct (text, cue) pairs, packed into the high and low 32 bits of an integer. Cue -1 is skipped."""
    pairs = np.sort(text_ids[cue_ids >= 0] << 32 | cue_ids[cue_ids >= 0])
    return pairs[np.diff(pairs, prepend=-1) != 0]
