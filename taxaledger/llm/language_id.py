"""Language identification, including language proportions for multilingual documents.

Spark counts the hashed character n-grams of all training texts per language. These give every word
a likelihood under each language, from which `mixtures` infers each document's languages.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from taxaledger.llm.arrays import (
    GOLDEN_GAMMA,
    to_code_points,
    to_list_column,
    lengths_to_offsets,
    offsets_to_row_indices,
    row_sums,
    count_unique_per_row,
)
from taxaledger.llm.mixtures import WordLikelihoods, infer_mixtures
from taxaledger.llm.tasks import (
    BATCH_BYTES,
    Batches,
    Columns,
    split_batches,
    select_id_and_text,
    map_batches,
    sum_by_key,
)
from taxaledger.llm.words import TokenisedTexts
from taxaledger.workspace import materialize

UNDETERMINED = "und"
# N-gram lengths. Each word is padded with a space on both sides.
WIDTHS = (1, 2, 3, 4)
# The model uses one megabyte per language, which bounds the data collected and broadcast.
HASH_BITS = 18
MAX_LANGUAGES = 256
# Probability mass spread uniformly over all hashes, so unseen n-grams favour no language.
SMOOTHING = 0.01
# Cap on the log-likelihood ratio one word, such as a name, can contribute against a language.
MAX_LOG_RATIO = 12.0

_PREDICTION_SCHEMA = "doc_id long, lang_pred string, score double, languages array<struct<lang:string,share:double>>"
# Intermediate arrays scale with a batch's text size times the number of languages.
_BATCH_CELLS = 16 << 20
_LANGUAGES_PER_FETCH = 16


@dataclass(frozen=True)
class LanguageIdentifier:
    """A fitted model: `languages` in byte order, with log priors and n-gram log probabilities.

    Each additional language must improve a text's log likelihood by `penalty` plus
    `penalty_per_word` per word, because a mixture of related languages fits any long text slightly
    better than a single one.
    """

    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray
    penalty: float = 15.0
    penalty_per_word: float = 0.05

    @classmethod
    def fit(cls, examples: DataFrame) -> LanguageIdentifier:
        """Fit on the full `text` of every row with a `lang`, including duplicate rows.

        Languages whose texts contain no letters are skipped. Raises ValueError for more than
        `MAX_LANGUAGES` languages.
        """
        texts = examples.selectExpr(
            "string(lang) AS lang", "string(text) AS text"
        ).dropna()
        aggregated = sum_by_key(texts, _count_ngrams, "lang string, hash int")
        counts_df = materialize(aggregated, "n-gram-counts")
        totals = dict(counts_df.groupBy("lang").sum("count").take(MAX_LANGUAGES + 1))
        if len(totals) > MAX_LANGUAGES:
            raise ValueError(f"the examples have more than {MAX_LANGUAGES} languages")

        languages = sorted(totals)
        sizes = np.array([totals[lang] for lang in languages], np.float64)
        probs = np.full(
            (len(languages), 1 << HASH_BITS), SMOOTHING / 2**HASH_BITS, np.float32
        )
        for start in range(0, len(languages), _LANGUAGES_PER_FETCH):
            lang_batch = languages[start : start + _LANGUAGES_PER_FETCH]
            lang, hashes, counts = (
                counts_df.filter(col("lang").isin(lang_batch)).toArrow().columns
            )
            rows = pc.index_in(lang, pa.array(languages)).to_numpy()
            probs[rows, hashes.to_numpy()] += (
                (1 - SMOOTHING) * counts.to_numpy() / sizes[rows]
            )
        return cls(languages, np.log(sizes / sizes.sum()), np.log(probs, out=probs))

    def identify(self, documents: DataFrame) -> DataFrame:
        """Return each row's `doc_id` and the `languages` of its full text, by descending `share`.

        A share is a fraction of the text's letters, with ties broken by language sort order.
        `lang_pred` is the top language. `score` is its share times the posterior probability that
        the words assigned to it are in that language.

        Null texts and texts without letters get 'und', a score of 0 and no languages, as do all
        texts if the model is empty. Predictions depend only on the text. Duplicate rows and null
        ids are preserved.
        """
        broadcast_model = documents.sparkSession.sparkContext.broadcast(self)

        def predict_batch(batch: pa.RecordBatch) -> Columns:
            return [
                batch["doc_id"],
                *broadcast_model.value.identify_batch(batch["text"]),
            ]

        max_bytes = min(BATCH_BYTES, _BATCH_CELLS // max(len(self.languages), 1))
        return map_batches(
            select_id_and_text(documents),
            predict_batch,
            _PREDICTION_SCHEMA,
            max_bytes=max_bytes,
        )

    def identify_batch(self, texts: pa.Array) -> Columns:
        """Compute the `lang_pred`, `score` and `languages` columns for a batch within a task."""
        words = extract_alphabetic_words(texts)
        lang_codes = pa.array([*self.languages, UNDETERMINED])
        valid_rows = np.flatnonzero(words.lengths * len(self.languages))
        shares = np.zeros((len(texts), len(self.languages)))
        scores = np.zeros(len(texts))
        top_langs = np.full(len(texts), len(self.languages))
        if len(valid_rows):
            non_empty_texts = replace(
                words, offsets=lengths_to_offsets(words.lengths[valid_rows])
            )
            shares[valid_rows], top_langs[valid_rows], scores[valid_rows] = self._infer(
                non_empty_texts
            )

        rows, lang_ids = np.nonzero(shares)
        order = np.lexsort((-shares[rows, lang_ids], rows))
        fields = lang_codes.take(lang_ids[order]), pa.array(
            shares[rows, lang_ids][order]
        )
        mixtures = pa.StructArray.from_arrays(fields, ["lang", "share"])
        return [
            lang_codes.take(top_langs),
            scores,
            to_list_column(mixtures, lengths_to_offsets((shares > 0).sum(1))),
        ]

    def word_logs(self, vocabulary: pa.Array) -> np.ndarray:
        """Return a language-by-word matrix of log likelihoods, relative to each word's maximum.

        Each character appears in several n-grams, so log probabilities are averaged over `WIDTHS`.
        """
        hashes, offsets = _hash_ngrams(vocabulary)
        log_probs = np.array(
            [row_sums(row.take(hashes), offsets) for row in self.log_probabilities]
        )
        return np.maximum((log_probs - log_probs.max(0)) / len(WIDTHS), -MAX_LOG_RATIO)

    def _infer(
        self, words: TokenisedTexts
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        ids, counts, offsets = count_unique_per_row(words.ids.copy(), words.offsets)
        log_likelihoods = self.word_logs(words.vocabulary).take(ids, 1)
        likelihoods = WordLikelihoods(
            np.exp(log_likelihoods), counts.astype(np.float32), offsets
        )
        penalties = self.penalty + self.penalty_per_word * words.lengths
        memberships = likelihoods.memberships(
            infer_mixtures(likelihoods, self.log_priors, penalties)
        )

        letters_only = pc.replace_substring(words.vocabulary, " ", "")
        letter_counts = likelihoods.totals(
            memberships * pc.utf8_length(letters_only).to_numpy()[ids]
        )
        shares = letter_counts / letter_counts.sum(0)
        top_langs = letter_counts.argmax(0)
        top_memberships = memberships[
            top_langs[offsets_to_row_indices(offsets)], np.arange(len(ids))
        ]
        log_joint = (
            likelihoods.totals(log_likelihoods * top_memberships)
            + self.log_priors[:, None]
        )
        odds = np.exp(log_joint - log_joint.max(0))
        return (
            shares.T,
            top_langs,
            (shares * odds / odds.sum(0))[top_langs, np.arange(len(top_langs))],
        )


def extract_alphabetic_words(texts: pa.Array) -> TokenisedTexts:
    """Return lowercased words that contain a letter, collapsing runs of non-letters to a space."""
    words = TokenisedTexts.split(texts)
    lowercased = pc.utf8_lower(words.vocabulary)
    has_non_alpha = pc.invert(pc.utf8_is_alpha(lowercased))
    collapsed = pc.replace_substring_regex(
        lowercased.filter(has_non_alpha), r"[^\pL\pM]+", " "
    )
    cleaned = pc.if_else(
        pc.match_substring_regex(collapsed, r"\pL"), pc.ascii_trim(collapsed, " "), ""
    )
    encoded = pc.replace_with_mask(
        lowercased, has_non_alpha, cleaned
    ).dictionary_encode()
    words = TokenisedTexts(
        encoded.dictionary, encoded.indices.to_numpy()[words.ids], words.offsets
    )
    return words.select(words.is_spelt())


def _hash_ngrams(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of n-gram hashes grouped by word, and each word's offset into it."""
    code_points, offsets = to_code_points(
        pc.binary_join_element_wise("", vocabulary, "", " ")
    )
    lengths = np.diff(offsets)
    remaining_chars = np.repeat(offsets[1:], lengths) - np.arange(len(code_points))
    padded = np.append(code_points, np.zeros(max(WIDTHS), code_points.dtype)).astype(
        np.uint64
    )
    state = np.zeros(len(code_points), np.uint64)
    hashes = np.empty((len(code_points), len(WIDTHS)), np.intp)
    for width in range(1, max(WIDTHS) + 1):
        state = (state + padded[width - 1 :][: len(code_points)]) * GOLDEN_GAMMA
        if width in WIDTHS:
            hashes[:, WIDTHS.index(width)] = state >> np.uint64(64 - HASH_BITS)
    counts = sum(np.maximum(lengths - width + 1, 0) for width in WIDTHS)
    return hashes[remaining_chars[:, None] >= np.array(WIDTHS)], lengths_to_offsets(
        counts
    )


def _count_ngrams(batches: Batches) -> Iterator[Columns]:
    for batch in split_batches(batches):
        words = extract_alphabetic_words(batch["text"])
        langs = batch["lang"].dictionary_encode()
        word_lang_ids = np.repeat(langs.indices.to_numpy(), words.lengths)
        for lang_id, lang in enumerate(langs.dictionary):
            word_counts = np.bincount(words.ids[word_lang_ids == lang_id])
            word_ids = np.flatnonzero(word_counts)
            hashes, offsets = _hash_ngrams(words.vocabulary.take(word_ids))
            counts = np.bincount(
                hashes, np.repeat(word_counts[word_ids], np.diff(offsets))
            )
            buckets = np.flatnonzero(counts)
            yield [
                pa.repeat(lang, len(buckets)),
                buckets.astype(np.int32),
                counts[buckets].astype(np.int64),
            ]
