"""Mine the top-scoring collocations per language using best-first branch and bound.

Splitting a phrase that occurs `a` times among `n` words into parts that occur `l` and `r` times
scores `floor(1000 * a * n / (l * r))`, and the phrase's score is the minimum over all splits. Since
`a <= r`, no phrase can score more than `1000 * n / l`, where `l` is the count of any of its prefixes.
A prefix count thus gives an upper bound for all its extensions, and the first word's is the tightest.

The *frontier* is seeded with the frequent words. Each round visits the frontier phrases with the
highest bounds in a single pass over the texts. This determines their scores and whether a longer
phrase subsumes them, and replaces them with their frequent extensions. Phrases whose bound is below
their language's top-k threshold are pruned unvisited, and the search ends when the frontier is empty.
In a large corpus the threshold is high, so the most common (and most expensive) words are never expanded.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    desc,
    element_at,
    explode,
    expr,
    lit,
    octet_length,
    pmod,
    size,
    struct,
    xxhash64,
    zeroifnull,
)

from taxaledger.llm.phrase_index import AFTER, ITSELF, PhraseIndex, SegmentedWords
from taxaledger.llm.tasks import (
    Batches,
    Columns,
    split_batches,
    sum_frequent_keys,
    map_batches,
    sum_by_key,
)
from taxaledger.operators.frames import empty_table, union_tables, top_n_per_group
from taxaledger.operators.joins import skew_aware_join
from taxaledger.workspace import materialize, materialize_and_count

UNDETERMINED = "und"

_PHRASE_KEY = ["lang", "phrase"]
_METRIC_TYPES = dict.fromkeys(("a", "l", "r", "n", "score"), "bigint")
_RESULT_TYPES = {
    "lang": "string",
    "rank": "bigint",
    "phrase": "string",
    **_METRIC_TYPES,
}
_BATCH_BYTES = 2 << 20
# Per-phrase memory overhead in the index, excluding the phrase text.
_NODE_BYTES = 32


@dataclass(frozen=True)
class MiningConfig:
    """Settings for mining the `top` phrases per language, of 2 to `max_words` words each.

    A phrase must occur at least `min_count` times. `round_bytes` is the approximate broadcast size
    per round and does not affect the results.
    """

    top: int = 2000
    min_count: int = 100
    max_words: int = 5
    round_bytes: int = 32 << 20

    def __post_init__(self) -> None:
        if self.max_words < 2 or min(self.top, self.min_count, self.round_bytes) < 1:
            raise ValueError(
                "max_words must be at least 2, and the other settings positive"
            )


def mine_collocations(
    documents: DataFrame, mining: MiningConfig = MiningConfig()
) -> DataFrame:
    """Return the top phrases in `text` per `lang`, with `rank`, `phrase`, `a`, `l`, `r`, `n` and `score`.

    A-Z is lower-cased. Words are split on spaces and tabs, and phrases never span a line break or
    any of `.,;:!?`. Occurrences may overlap. If several splits have the same score, the first is
    used. A phrase is excluded if it only ever occurs inside one longer phrase of at most `max_words`
    words. Phrases are ranked by score descending, then `a` descending, then phrase bytes. All
    arithmetic is exact.

    A null `lang` is treated as 'und' and null text as empty. Duplicate rows are counted each time
    and other columns are ignored. The result is empty if there are no frequent phrases.
    """
    texts = documents.select(
        coalesce(col("lang").cast("string"), lit(UNDETERMINED)).alias("lang"),
        coalesce(col("text").cast("string"), lit("")).alias("text"),
    )
    top_phrases = empty_table(documents.sparkSession, _RESULT_TYPES)
    frontier, frontier_size = materialize_and_count(
        _find_frequent_words(texts, mining), "frontier"
    )
    while frontier_size:
        in_round = _next_round_condition(frontier, mining.round_bytes)
        visited = frontier.filter(in_round)
        counts = _count_around(visited, texts, mining)
        candidates = top_phrases.drop("rank").unionByName(
            _filter_closed_phrases(visited, counts)
        )
        top_phrases = materialize(
            _merge_top_phrases(candidates, mining.top), "best-phrases"
        )
        expanded = union_tables(
            [frontier.filter(~in_round), _extend_phrases(visited, counts)]
        )
        frontier, frontier_size = materialize_and_count(
            _prune_frontier(expanded, top_phrases, mining.top), "frontier"
        )
    return top_phrases


def _find_frequent_words(texts: DataFrame, mining: MiningConfig) -> DataFrame:
    """Build the initial frontier. `prefixes` holds the counts of the first word, first two words, etc."""

    def count_words(batches: Batches) -> Iterator[Columns]:
        for batch in split_batches(batches, max_bytes=_BATCH_BYTES):
            tokens = SegmentedWords.split(batch["text"])
            langs = batch["lang"].dictionary_encode()
            lang_ids = np.repeat(langs.indices.to_numpy(), np.diff(tokens.offsets))
            lang_ids, words, counts = tokens.count_pairs(lang_ids, slice(None))
            yield [langs.dictionary.take(lang_ids), words, counts]

    word_counts = materialize(
        sum_by_key(texts, count_words, "lang string, phrase string"), "word-counts"
    )
    totals = materialize(
        word_counts.groupBy("lang").agg(F.sum("count").alias("n")), "word-totals"
    )
    frequent = skew_aware_join(
        word_counts.filter(col("count") >= mining.min_count), totals, "lang", "inner"
    )
    return frequent.select(*_PHRASE_KEY, "n", array("count").alias("prefixes"))


def _next_round_condition(frontier: DataFrame, round_bytes: int) -> Column:
    """Build a filter for the highest-bound phrases that fit in one round, selecting at least one.

    These are the phrases with the rarest first words. If the phrases sharing one bound do not fit
    in a single round, they are hash-partitioned across several.
    """
    first_word_count = col("prefixes")[0]
    phrase_hash = xxhash64(*_PHRASE_KEY)
    size_bytes = (octet_length(concat(*_PHRASE_KEY)).cast("long") + _NODE_BYTES) * size(
        "prefixes"
    )
    histogram = frontier.groupBy(first_word_count.alias("head")).agg(
        F.sum(size_bytes), F.min(phrase_hash)
    )
    rarest = histogram.orderBy("head").limit(round_bytes // _NODE_BYTES + 1).toArrow()
    counts, sizes, min_hashes = (column.to_numpy() for column in rarest.columns)
    counts_in_budget = counts[np.cumsum(sizes) <= round_bytes]
    if len(counts_in_budget):
        return first_word_count <= int(counts_in_budget[-1])
    num_rounds = math.ceil(sizes[0] / round_bytes)
    return (first_word_count == int(counts[0])) & (
        pmod(phrase_hash, num_rounds) == int(min_hashes[0]) % num_rounds
    )


def _count_around(
    visited: DataFrame, texts: DataFrame, mining: MiningConfig
) -> DataFrame:
    """Count the suffixes of the visited phrases, and each frequent adjacent `word` on either `side`."""
    suffixes = visited.select(
        "*", explode(expr("sequence(1, size(prefixes))")).alias("words")
    )
    nodes = suffixes.groupBy(
        "lang", expr("substring_index(phrase, ' ', -words)").alias("phrase")
    )
    phrase_count = expr("max(if(words = size(prefixes), element_at(prefixes, -1), 0))")
    node_table = nodes.agg(
        phrase_count.alias("occurrences"), (phrase_count > 0).alias("is_visited")
    ).toArrow()
    index = texts.sparkSession.sparkContext.broadcast(PhraseIndex.build(node_table))

    def count_phrases(batches: Batches) -> Iterator[Columns]:
        for batch in split_batches(batches, max_bytes=_BATCH_BYTES):
            yield from index.value.count(batch["lang"], batch["text"], mining.max_words)

    def resolve_node_ids(batch: pa.RecordBatch) -> Columns:
        node_ids, *other_columns = batch.columns
        langs = index.value.langs.take(node_ids).dictionary_decode()
        return [langs, index.value.phrases.take(node_ids), *other_columns]

    # One key per node, plus at most one on each side of every occurrence of a visited phrase.
    max_keys = len(node_table) + 2 * int(node_table["occurrences"].to_numpy().sum())
    key_schema = "node int, side tinyint, word string"
    frequent = sum_frequent_keys(
        texts, count_phrases, key_schema, mining.min_count, max_keys
    )
    schema = "lang string, phrase string, side tinyint, word string, count long"
    resolved = map_batches(frequent.hint("rebalance"), resolve_node_ids, schema, "word")
    materialized = materialize(resolved, "phrase-counts")
    index.destroy()
    return materialized


def _filter_closed_phrases(visited: DataFrame, counts: DataFrame) -> DataFrame:
    """Return the visited phrases not subsumed by a longer one, each with its lowest-scoring split.

    Checking one-word extensions is enough: if any longer phrase is equally frequent, so is one of them.
    """
    neighbours = counts.filter(col("side") != ITSELF).selectExpr(
        *_PHRASE_KEY, "count AS a"
    )
    suffix_counts = counts.filter(col("side") == ITSELF).selectExpr(
        "lang", "phrase AS rest", "count AS r"
    )
    splits = (
        visited.filter("size(prefixes) > 1")
        .withColumn("a", element_at("prefixes", -1))
        .join(neighbours.hint("shuffle_hash"), [*_PHRASE_KEY, "a"], "left_anti")
        .selectExpr(
            "*", "posexplode(slice(prefixes, 1, size(prefixes) - 1)) AS (cut, l)"
        )
        .withColumn(
            "rest", expr("substring_index(phrase, ' ', cut + 1 - size(prefixes))")
        )
    )
    # Safe to broadcast: these are the phrases in the index, which was itself broadcast.
    scored = splits.join(broadcast(suffix_counts), ["lang", "rest"])
    min_split = F.min(
        struct(_score("a", "l", "r").alias("score"), "cut", "l", "r")
    ).alias("lowest")
    return (
        scored.groupBy(*_PHRASE_KEY, "a", "n")
        .agg(min_split)
        .select("*", "lowest.*")
        .drop("lowest", "cut")
    )


def _merge_top_phrases(phrases: DataFrame, top: int) -> DataFrame:
    """Rank the current top phrases together with one round's candidates. Both sets are small."""
    ranked = top_n_per_group(
        phrases, ["lang"], [desc("score"), desc("a"), "phrase"], top
    )
    return ranked.withColumn("rank", col("position").cast("long")).select(
        *_RESULT_TYPES
    )


def _extend_phrases(visited: DataFrame, counts: DataFrame) -> DataFrame:
    """Extend the visited phrases with each frequent next word. One round is small enough to broadcast."""
    return (
        counts.filter(col("side") == AFTER)
        .join(broadcast(visited), _PHRASE_KEY)
        .withColumn("phrase", concat_ws(" ", "phrase", "word"))
        .select(
            *_PHRASE_KEY, "n", array_append("prefixes", col("count")).alias("prefixes")
        )
    )


def _prune_frontier(frontier: DataFrame, top_phrases: DataFrame, top: int) -> DataFrame:
    """Drop phrases bounded below their language's top-k threshold. Ties may still rank, so are kept."""
    thresholds = top_phrases.filter(col("rank") == top).selectExpr(
        "lang", "score AS mark"
    )
    upper_bound = _score("1", "prefixes[0]", "1")
    return (
        skew_aware_join(frontier, thresholds, "lang")
        .filter(upper_bound >= zeroifnull("mark"))
        .drop("mark")
    )


def _score(whole: str, left: str, right: str) -> Column:
    """Build the score expression in decimal(38, 0), which avoids overflow for up to 10**17 words."""
    to_decimal = "CAST({} AS decimal(38, 0))".format
    return expr(f"({to_decimal(whole)} * n * 1000) DIV ({to_decimal(left)} * {right})")
