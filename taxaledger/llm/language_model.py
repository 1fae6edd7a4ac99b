"""Score full documents with a GRU language model trained on the corpus.

Spark counts every training word, and the most frequent get their own token id. Out-of-vocabulary
words map to a *word shape* (script, length and trailing punctuation) and receive a share of that
shape's probability based on their exact count, so the model is a distribution over all texts.

Regardless of corpus size, training starts with three warm-up passes over a sample, followed by one
epoch split into a few phases. In each phase, every task trains a model replica on its partition
with truncated backpropagation, and the replicas' weights are averaged.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    octet_length,
    pmod,
    xxhash64,
)

from taxaledger.llm.arrays import (
    to_binary_column,
    unpack_binary_column,
    to_list_column,
    lengths_to_offsets,
    row_sums,
)
from taxaledger.llm.gru import END, NetworkLayout, GruNetwork, truncated_gradients
from taxaledger.llm.optimisers import Adam
from taxaledger.llm.tasks import (
    Batches,
    Columns,
    split_batches,
    count_strings,
    select_id_and_text,
    map_batches,
    most_frequent,
    reduce_arrays,
)
from taxaledger.llm.words import TokenisedTexts
from taxaledger.workspace import materialize

# Two scripts, four length buckets and four last-character classes. Shape ids follow `END`.
_NUM_WORD_SHAPES = 2 * 4 * 4
_FIRST_WORD_ID = END + 1 + _NUM_WORD_SHAPES
# Longer words are excluded from the lexicon to bound the broadcast size.
_MAX_LEXICON_WORD_BYTES = 64
_BATCH_BYTES = 4 << 20
# Number of parallel token streams (lanes). The warm-up takes more, smaller steps.
_MIN_LANES = 32
_WARM_UP_LANES = 128
_MAX_LANES = 1024
_WARM_UP_PASSES = 3
# Each batch of texts is split into lanes long enough for about this many updates.
_UPDATES_PER_BATCH = 100


@dataclass(frozen=True)
class ModelConfig:
    """Model size and training hyperparameters."""

    # Number of words with their own token id, and the hidden state size.
    network_words: int = 4096
    hidden: int = 16
    # Number of words whose counts are broadcast. All other counts are looked up with a join.
    listed_words: int = 100_000
    # Number of time steps for truncated backpropagation.
    window: int = 16
    warm_up_tokens: int = 1_000_000
    phases: int = 2
    # Target tokens per replica in each phase, until `max_replicas` is reached.
    replica_tokens: int = 2_000_000
    max_replicas: int = 4096
    learning_rate: float = 0.02

    def __post_init__(self) -> None:
        if (
            not 0
            <= self.network_words
            <= min(self.listed_words, 2**16 - _FIRST_WORD_ID)
        ):
            raise ValueError(
                "network_words must fit into listed_words and into 16-bit ids"
            )


def score_documents(
    documents: DataFrame, held_out: Column, settings: ModelConfig = ModelConfig()
) -> DataFrame:
    """Train on the documents that are not `held_out`, then score the full text of all documents.

    Texts are split on ASCII whitespace, with A-Z lowercased and an end token appended. A null or
    empty text consists of only the end token. A null in `held_out` is treated as false.

    Returns one row per input row, including duplicate rows and null ids:

    - `doc_id`, `held_out`, `n_tokens`, `n_known` (tokens seen in training), `train_tokens`;
    - `base_score`, the log10 probability under the add-one unigram model of the training tokens;
    - `score`, the log10 probability under the recurrent model, and its `perplexity` per token.

    With no training rows, all tokens are unknown and the network keeps its initial weights. The
    model depends only on the training rows, not on their order or partitioning.
    """
    flagged = documents.select(
        "doc_id", "text", held_out.eqNullSafe(True).alias("held_out")
    )
    texts = select_id_and_text(flagged, "held_out")
    word_counts = materialize(_count_words(texts.filter("NOT held_out")), "word-counts")
    lexicon = Lexicon.gather(
        word_counts, texts.filter("NOT held_out").count(), settings
    )
    encoded = materialize(_encode(texts, lexicon), "encoded")

    layout = NetworkLayout.for_counts(lexicon.id_counts, settings.hidden)
    weights = _train(encoded.filter("NOT held_out"), layout, lexicon, settings)
    scored = _apply(encoded, layout, weights).join(
        _aggregate_oov_words(encoded, word_counts), "key", "left"
    )

    rare_log = coalesce("rare_log", lit(0.0))
    score = col("network_log") + col("shape_log") + rare_log
    log_denominator = math.log10(lexicon.tokens + lexicon.distinct + 1)
    return scored.select(
        "doc_id",
        "held_out",
        "n_tokens",
        (col("n_known") + coalesce("rare_known", lit(0))).alias("n_known"),
        lit(lexicon.tokens).cast("long").alias("train_tokens"),
        (col("count_log") + rare_log - col("n_tokens") * log_denominator).alias(
            "base_score"
        ),
        score.alias("score"),
        F.pow(10, -score / col("n_tokens")).alias("perplexity"),
    )


@dataclass(frozen=True)
class Lexicon:
    """The most frequent training words by descending count, with totals for the training set."""

    words: pa.Array
    counts: np.ndarray
    # Sum of the add-one counts of the words mapped to each id. Each shape includes one unseen word.
    id_counts: np.ndarray
    texts: int
    tokens: int
    distinct: int

    @classmethod
    def gather(
        cls, word_counts: DataFrame, num_texts: int, settings: ModelConfig
    ) -> Lexicon:
        """Collect a bounded lexicon from the `word`, `count` and `shape` of `num_texts` texts."""
        candidates = word_counts.filter(octet_length("word") <= _MAX_LEXICON_WORD_BYTES)
        top_words = most_frequent(candidates, settings.listed_words).toArrow()
        top_words = top_words.sort_by([("count", "descending"), ("word", "ascending")])
        top_counts = top_words["count"].to_numpy()
        vocab_slice = slice(settings.network_words)
        by_shape = (
            word_counts.groupBy("shape").agg(F.sum("count"), count("*")).collect()
        )

        mass = 1 - np.bincount(
            top_words["shape"].to_numpy()[vocab_slice],
            top_counts[vocab_slice] + 1,
            _NUM_WORD_SHAPES,
        )
        for shape, tokens, distinct in by_shape:
            mass[shape] += tokens + distinct
        return cls(
            top_words["word"].combine_chunks(),
            top_counts,
            np.concatenate([[num_texts + 1.0], mass, top_counts[vocab_slice] + 1]),
            num_texts,
            tokens=num_texts + sum(tokens for _, tokens, _ in by_shape),
            distinct=(num_texts > 0) + sum(distinct for _, _, distinct in by_shape),
        )

    def encode(self, texts: pa.Array) -> Columns:
        """Return each text's token ids, lexicon-based score terms and out-of-lexicon words."""
        words = TokenisedTexts.split(texts)
        ranks = pc.index_in(words.vocabulary, self.words).fill_null(-1).to_numpy()
        has_id = (ranks >= 0) & (_FIRST_WORD_ID + ranks < len(self.id_counts))
        ids = np.where(
            has_id,
            _FIRST_WORD_ID + ranks,
            END + 1 + _compute_word_shapes(words.vocabulary),
        )
        count_log = np.log10(np.append(self.counts, 0)[ranks] + 1)
        shape_log = np.where(has_id, 0, count_log - np.log10(self.id_counts[ids]))

        tokens = np.insert(ids.astype(np.uint16)[words.ids], words.offsets[1:], END)
        oov_words = words.select((ranks < 0)[words.ids])
        return [
            to_binary_column(tokens, lengths_to_offsets(words.lengths + 1)),
            words.lengths + 1,
            words.lengths - oov_words.lengths + (self.texts > 0),
            row_sums(count_log[words.ids], words.offsets) + math.log10(self.texts + 1),
            row_sums(shape_log[words.ids], words.offsets),
            to_list_column(oov_words.vocabulary.take(oov_words.ids), oov_words.offsets),
        ]


def _compute_word_shapes(words: pa.Array) -> np.ndarray:
    data, offsets = unpack_binary_column(words)
    last_byte = np.append(data, 0)[offsets[1:] - 1]
    endings = [
        np.isin(last_byte, list(b".!?")),
        np.isin(last_byte, list(b",;:")),
        last_byte < ord("A"),
    ]
    length_bucket = np.digitize(np.diff(offsets), [7, 10, 14])
    is_ascii = pc.string_is_ascii(words).to_numpy(zero_copy_only=False)
    return is_ascii * 16 + length_bucket * 4 + np.select(endings, [1, 2, 3])


def _count_words(texts: DataFrame) -> DataFrame:
    def tokenise(batch: pa.Array) -> pa.Array:
        return pc.ascii_split_whitespace(pc.ascii_lower(batch)).flatten()

    def add_shapes(batch: pa.RecordBatch) -> Columns:
        return [*batch.columns, _compute_word_shapes(batch["word"])]

    word_counts = count_strings(texts, tokenise).filter("word != ''")
    return map_batches(
        word_counts, add_shapes, "word string, count long, shape int", "word"
    )


def _encode(texts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Encode each row and add a unique `key`, which is stable once the result is materialized."""
    broadcast_lexicon = texts.sparkSession.sparkContext.broadcast(lexicon)

    def encode_batch(batch: pa.RecordBatch) -> Columns:
        return [
            *batch.drop_columns("text").columns,
            *broadcast_lexicon.value.encode(batch["text"]),
        ]

    schema = (
        "doc_id long, held_out boolean, tokens binary, n_tokens long, n_known long, "
        "count_log double, shape_log double, rare array<string>"
    )
    encoded = map_batches(texts, encode_batch, schema, max_bytes=_BATCH_BYTES)
    return encoded.withColumn("key", monotonically_increasing_id())


def _aggregate_oov_words(encoded: DataFrame, word_counts: DataFrame) -> DataFrame:
    """Count each row's out-of-lexicon words seen in training and sum their log counts.

    Frequent training words are in the lexicon, so the join keys are either rare or unmatched.
    """
    oov_words = encoded.select("key", explode("rare").alias("word"))
    return (
        oov_words.join(word_counts.select("word", "count").hint("shuffle_hash"), "word")
        .groupBy("key")
        .agg(
            count("*").alias("rare_known"),
            F.sum(log10(col("count") + 1)).alias("rare_log"),
        )
    )


def _train(
    train_df: DataFrame, layout: NetworkLayout, lexicon: Lexicon, settings: ModelConfig
) -> np.ndarray:
    """Warm up one network to give all replicas the same starting weights, then train one epoch."""
    weights = layout.initial_weights(lexicon.id_counts)
    if not lexicon.tokens:
        return weights
    texts = train_df.select(
        "tokens", pmod(xxhash64("doc_id", "tokens"), 2**40).alias("lot")
    )
    row_hash = col("lot")
    window = settings.window
    learning_rate = settings.learning_rate

    fraction = settings.warm_up_tokens / lexicon.tokens
    warm_up_df = texts.filter(row_hash < fraction * 2**40).repartition(1)
    warm_up_args = _WARM_UP_PASSES, _WARM_UP_LANES
    weights = _train_replicas(
        warm_up_df, layout, weights, window, learning_rate, *warm_up_args
    )

    num_replicas = math.ceil(lexicon.tokens / settings.phases / settings.replica_tokens)
    for phase in range(settings.phases):
        phase_df = texts.filter(row_hash % settings.phases == phase)
        phase_df = phase_df.repartition(
            min(num_replicas, settings.max_replicas), row_hash
        )
        weights = _train_replicas(
            phase_df, layout, weights, window, learning_rate / 2 ** (phase + 1)
        )
    return weights


def _train_replicas(
    texts: DataFrame,
    layout: NetworkLayout,
    initial_weights: np.ndarray,
    window: int,
    learning_rate: float,
    passes: int = 1,
    max_lanes: int = _MAX_LANES,
) -> np.ndarray:
    """Train one replica per partition and average their parameters, weighted by token count."""

    def train_replica(batches: Batches) -> np.ndarray:
        network = GruNetwork(layout, initial_weights.copy())
        optimiser, num_tokens = Adam(network.flat), 0
        for tokens in _iter_token_streams(batches):
            lanes = np.clip(
                len(tokens) // (window * _UPDATES_PER_BATCH), _MIN_LANES, max_lanes
            )
            for gradient in truncated_gradients(
                network, np.tile(tokens, passes), lanes, window
            ):
                optimiser.step(gradient, learning_rate)
            num_tokens += len(tokens)
        return np.append(network.flat, 1.0) * num_tokens

    sorted_df = texts.sortWithinPartitions("lot", "tokens")
    total = reduce_arrays(sorted_df, train_replica, np.zeros(len(initial_weights) + 1))
    return (total[:-1] / total[-1]).astype(np.float32) if total[-1] else initial_weights


def _iter_token_streams(batches: Batches) -> Iterator[np.ndarray]:
    for batch in split_batches(batches, "tokens", _BATCH_BYTES):
        yield unpack_binary_column(batch["tokens"])[0].view(np.uint16)


def _apply(encoded: DataFrame, layout: NetworkLayout, weights: np.ndarray) -> DataFrame:
    """Replace each row's token ids with their log10 probability under the network."""

    def score_batch(batch: pa.RecordBatch) -> Columns:
        data, offsets = unpack_binary_column(batch["tokens"])
        scores = GruNetwork(layout, weights).log_likelihoods(
            data.view(np.uint16), offsets // 2
        )
        return [*batch.drop_columns("tokens").columns, scores / math.log(10)]

    schema = f"{encoded.drop('rare', 'tokens').schema.toNullable().toDDL()}, network_log double"
    return map_batches(
        encoded.drop("rare"), score_batch, schema, "tokens", 2 * _BATCH_BYTES
    )
