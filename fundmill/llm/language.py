"""Span-level language identification using character n-grams and Viterbi decoding."""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundmill.llm.words import (
    SINGLE_CHAR_WORD_FLAG,
    WordBatch,
    lengths_to_offsets,
    folded_alphabet,
    concat_ranges,
    split_words,
)
from fundmill.llm.workers import (
    to_python_strings,
    chunk_by_size,
    build_list_array,
    apply_text_kernel,
    ship_library,
    build_struct_array,
)

UNDETERMINED = "und"
SWITCH_PENALTY = 15.0

# These limits cap the model size at 128 MB.
MAX_LANGUAGES = 256
_BUCKET_BITS = 17
_NUM_BUCKETS = 1 << _BUCKET_BITS

_MAX_NGRAM_LENGTH = 4
_SMOOTHING = 0.1
# Minimum fraction of a language's training words that must use a script for it to be a candidate for that script.
_MIN_SCRIPT_SHARE = 0.01
# Cap on a single word's penalty against a candidate language, so that a name or loanword does not start a new span.
_MAX_WORD_EVIDENCE = 12.0

# Unicode ranges by script. All other letters fall into one additional catch-all script.
SCRIPTS = {
    "Latin": ((0x0041, 0x036F), (0x1E00, 0x1EFF)),
    "Greek": ((0x0370, 0x03FF), (0x1F00, 0x1FFF)),
    "Cyrillic": ((0x0400, 0x052F),),
    "Armenian": ((0x0530, 0x058F),),
    "Hebrew": ((0x0590, 0x05FF),),
    "Arabic": ((0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)),
    "Devanagari": ((0x0900, 0x097F),),
    "Bengali": ((0x0980, 0x09FF),),
    "Tamil": ((0x0B80, 0x0BFF),),
    "Thai": ((0x0E00, 0x0E7F),),
    "Georgian": ((0x10A0, 0x10FF),),
    "Hangul": ((0x1100, 0x11FF), (0xAC00, 0xD7AF)),
    "Ethiopic": ((0x1200, 0x139F),),
    "Kana": ((0x3040, 0x30FF),),
    "Han": ((0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)),
}

# Layout of the per-language count vector: n-gram counts by bucket, word counts by script, then the document count.
_COUNT_VECTOR_SIZE = _NUM_BUCKETS + len(SCRIPTS) + 2
_RESULT_SCHEMA = "struct<lang: string, score: double, spans: array<struct<start: long, end: long, lang: string>>>"


@cache
def _build_script_table() -> np.ndarray:
    table = np.full(SINGLE_CHAR_WORD_FLAG, len(SCRIPTS), np.uint8)
    for script_id, ranges in enumerate(SCRIPTS.values()):
        for first, last in ranges:
            table[first : last + 1] = script_id
    return table


def _tokenize(texts: list[str]) -> WordBatch:
    return split_words(texts, folded_alphabet("LM"))


def _detect_scripts(words: WordBatch) -> np.ndarray:
    return _build_script_table().take(
        words.symbols[words.offsets] % SINGLE_CHAR_WORD_FLAG
    )


def _ngram_buckets(words: WordBatch) -> Iterator[np.ndarray]:
    """Yield, for each n-gram length, the hash bucket of the n-gram ending at each letter, including word boundaries."""
    multiplier = np.uint32(0x9E3779B1)
    offsets = words.offsets
    marked_symbols = words.symbols.copy()
    marked_symbols[offsets + words.lengths - 1] |= 2 * SINGLE_CHAR_WORD_FLAG
    hashes = words.symbols * multiplier
    for length in range(1, _MAX_NGRAM_LENGTH + 1):
        yield (hashes >> (32 - _BUCKET_BITS)).astype(np.intp)
        prefix_hashes = np.roll(hashes, 1)
        prefix_hashes[offsets] = length << 23
        hashes = (prefix_hashes + marked_symbols) * multiplier


def viterbi(scores: np.ndarray, bounds: np.ndarray, penalty: float) -> np.ndarray:
    """Return the word labels that maximise each text's total score minus ``penalty`` per label change.

    ``scores`` has one row per label and one column per word, and ``bounds`` holds the text
    boundaries. Decoding is vectorised across texts, advancing one word per step. Ties prefer the
    current label, then the lowest label index.
    """
    lengths = np.diff(bounds)
    length_rank = np.argsort(np.argsort(-lengths, kind="stable"))
    word_positions = concat_ranges(lengths)
    step_bounds = lengths_to_offsets(np.bincount(word_positions))
    packed_indices = step_bounds[word_positions] + np.repeat(length_rank, lengths)
    path_scores = np.empty(scores.shape)
    path_scores[:, packed_indices] = scores
    steps = list(
        zip(
            step_bounds[:-2].tolist(),
            step_bounds[1:-1].tolist(),
            step_bounds[2:].tolist(),
            strict=True,
        )
    )
    for prev_start, start, end in steps:
        prev_scores = path_scores[:, prev_start : prev_start + end - start]
        path_scores[:, start:end] += np.maximum(
            prev_scores, prev_scores.max(axis=0) - penalty
        )

    labels = path_scores.argmax(axis=0)
    can_keep_label = path_scores >= path_scores.max(axis=0) - penalty
    columns = np.arange(len(packed_indices))
    for prev_start, start, end in reversed(steps):
        prev_scores = slice(prev_start, prev_start + end - start)
        next_labels = labels[start:end]
        np.copyto(
            labels[prev_scores],
            next_labels,
            where=can_keep_label[next_labels, columns[prev_scores]],
        )
    return labels[packed_indices]


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier holding each language's character n-gram log probabilities, scripts and log prior."""

    languages: list[str]
    gram_scores: np.ndarray
    uses_script: np.ndarray
    priors: np.ndarray

    def label(
        self,
        docs: DataFrame,
        text: str = "text",
        name: str = "language",
        switch_penalty: float = SWITCH_PENALTY,
    ) -> DataFrame:
        """Add a struct column ``name`` with ``lang``, ``score`` and ``spans`` of ``(start, end, lang)``.

        Each word's candidate languages are filtered by script and scored by n-grams, then
        :func:`viterbi` assigns the labels. ``lang`` is the language covering the most letters, with
        ties broken by name. ``score`` is its fraction of the letters multiplied by its probability
        given the words assigned to it.

        The result depends only on the row's full text, so duplicate rows get identical results and
        no shuffle is needed. A null text, a text without letters, or a model without languages
        produces ``und``, a score of 0 and no spans.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)

        def identify(texts: list[str]) -> pa.Array:
            return broadcast_model.value.identify(texts, switch_penalty)

        return docs.withColumn(
            name, apply_text_kernel(docs.sparkSession, identify, text, _RESULT_SCHEMA)
        )

    def word_scores(self, words: WordBatch) -> np.ndarray:
        """Return log likelihoods by language and word, shifted so the best is 0. Unseen scripts score all languages equally."""
        ngram_buckets = list(_ngram_buckets(words))
        offsets = words.offsets
        scores = np.array(
            [
                np.add.reduceat(
                    sum(row.take(buckets) for buckets in ngram_buckets), offsets
                )
                for row in self.gram_scores
            ]
        )
        scripts = _detect_scripts(words)
        is_known_script = self.uses_script.any(axis=0)
        is_candidate = (self.uses_script | ~is_known_script).take(scripts, axis=1)
        scores = np.where(
            is_candidate,
            scores * is_known_script.take(scripts) / _MAX_NGRAM_LENGTH,
            -np.inf,
        )
        return np.where(
            is_candidate,
            np.maximum(scores - scores.max(axis=0), -_MAX_WORD_EVIDENCE),
            -np.inf,
        )

    def identify(
        self, texts: list[str], switch_penalty: float = SWITCH_PENALTY
    ) -> pa.StructArray:
        """Identify the languages in a batch of texts, returning the struct described in :meth:`label` for each."""
        if not self.languages:
            fallback_model = LanguageModel(
                [UNDETERMINED], np.zeros((1, 1)), np.zeros((1, 1), bool), np.zeros(1)
            )
            return fallback_model.identify([""] * len(texts))
        words = _tokenize(
            [text if any(map(str.isalpha, text)) else "" for text in texts]
        )
        text_indices = np.repeat(np.arange(len(texts)), np.diff(words.bounds))
        has_words = np.diff(words.bounds) > 0
        scores = self.word_scores(words)
        scores[:, words.bounds[:-1][has_words]] += self.priors[:, None]
        labels = viterbi(scores, words.bounds, switch_penalty)

        text_lang_keys = text_indices * len(self.languages) + labels
        letter_counts = np.bincount(
            text_lang_keys, words.lengths, len(texts) * len(self.languages)
        ).reshape(len(texts), -1)
        primary_labels = letter_counts.argmax(axis=1)
        primary_words = np.flatnonzero(labels == primary_labels[text_indices])
        log_scores = np.array(
            [
                np.bincount(text_indices[primary_words], row[primary_words], len(texts))
                for row in scores
            ]
        )
        probability = 1 / np.exp(log_scores - log_scores.max(axis=0)).sum(axis=0)

        lang_names = pa.array([*self.languages, UNDETERMINED])
        first_words = np.flatnonzero(np.diff(text_lang_keys, prepend=-1))
        last_words = np.flatnonzero(np.diff(text_lang_keys, append=-1))
        return build_struct_array(
            lang=lang_names.take(
                np.where(has_words, primary_labels, len(self.languages))
            ),
            score=probability
            * letter_counts.max(axis=1)
            / np.maximum(letter_counts.sum(axis=1), 1),
            spans=build_list_array(
                np.searchsorted(first_words, words.bounds),
                start=words.starts[first_words],
                end=words.starts[last_words] + words.lengths[last_words],
                lang=lang_names.take(labels[first_words]),
            ),
        )


def fit_language_model(
    docs: DataFrame, label: str = "lang", text: str = "text"
) -> LanguageModel:
    """Fit a model by counting character n-grams and scripts over the full text of every labelled row.

    Duplicate rows are counted each time. Counts are pre-aggregated within each partition, so the
    shuffle is insensitive to language skew and corpus size. Raises ``ValueError`` if there are more
    than :data:`MAX_LANGUAGES` distinct labels. With no labels, the model has no languages.
    """
    ship_library(docs.sparkSession)
    labelled_df = docs.select(
        F.col(label).cast("string").alias("lang"),
        F.col(text).cast("string").alias("text"),
    )
    labelled_df = labelled_df.filter("lang IS NOT NULL")
    languages = sorted(
        name
        for (name,) in labelled_df.select("lang")
        .distinct()
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(
            f"The column {label} holds more than {MAX_LANGUAGES} languages."
        )
    partial_counts_df = labelled_df.mapInArrow(
        _count, "lang string, slot long, count long"
    )
    lang_names, slots, totals = (
        partial_counts_df.groupBy("lang", "slot").sum("count").toArrow().columns
    )
    counts = np.zeros((len(languages), _COUNT_VECTOR_SIZE))
    counts[
        pc.index_in(lang_names, pa.array(languages, lang_names.type)).to_numpy(),
        slots.to_numpy(),
    ] = totals.to_numpy()

    ngram_counts = counts[:, :_NUM_BUCKETS]
    script_counts = counts[:, _NUM_BUCKETS:-1]
    doc_counts = counts[:, -1]
    smoothed_counts = ngram_counts + _SMOOTHING
    return LanguageModel(
        languages,
        np.log(smoothed_counts / smoothed_counts.sum(axis=1, keepdims=True)).astype(
            np.float32
        ),
        script_counts > _MIN_SCRIPT_SHARE * script_counts.sum(axis=1, keepdims=True),
        np.log(doc_counts / doc_counts.sum()),
    )


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts_by_language: dict[str, np.ndarray] = defaultdict(
        lambda: np.zeros(_COUNT_VECTOR_SIZE, np.int64)
    )
    for batch in batches:
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            counts = counts_by_language[language.as_py()]
            counts[-1] += len(texts)
            for chunk in chunk_by_size(pc.binary_length(texts).fill_null(0).to_numpy()):
                words = _tokenize(to_python_strings(texts[chunk]))
                counts[_NUM_BUCKETS:-1] += np.bincount(
                    _detect_scripts(words), minlength=len(SCRIPTS) + 1
                )
                for buckets in _ngram_buckets(words):
                    counts[:_NUM_BUCKETS] += np.bincount(
                        buckets, minlength=_NUM_BUCKETS
                    )
    for language, counts in counts_by_language.items():
        slots = np.flatnonzero(counts)
        yield pa.record_batch(
            {
                "lang": pa.repeat(language, len(slots)),
                "slot": slots,
                "count": counts[slots],
            }
        )
