"""Byte-level BPE encoding and decoding, with a precomputed lexicon of frequent words.

Spark counts words across the corpus and applies BPE merges once to the most frequent ones. The
results are compiled into a minimal finite-state transducer that each executor memory-maps. Other
words fall back to exact BPE merging, so the lexicon affects speed but never the output.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, octet_length

from taxaledger.llm.arrays import to_list_column, lengths_to_offsets, ranges
from taxaledger.llm.byte_pairs import Vocabulary
from taxaledger.llm.pretokens import split_words
from taxaledger.llm.tasks import (
    Batches,
    Columns,
    count_strings,
    select_id_and_text,
    map_batches,
    map_partitions,
    most_frequent,
    write_shared_file,
)
from taxaledger.llm.transducer import Transducer
from taxaledger.workspace import materialize

# Longer words are excluded to bound the lexicon's size, and are merged on demand instead.
MAX_LEXICON_WORD_BYTES = 32
_BATCH_BYTES = 2 << 20
# Capacity of the per-task LRU cache of merged words, which uses about 20 MB when full.
_WORD_CACHE_SIZE = 1 << 16

MergeFn = Callable[[bytes], list[int]]


@dataclass(frozen=True)
class BpeCodec:
    """BPE codec backed by a broadcast vocabulary and a lexicon file distributed to executors."""

    vocabulary: Broadcast
    lexicon_file: str

    @classmethod
    def compile(
        cls,
        documents: DataFrame,
        tokenizer_path: str | Path,
        lexicon_words: int = 250_000,
    ) -> BpeCodec:
        """Load a tokenizer file and compile a lexicon of the `lexicon_words` most frequent words.

        Words tied at the cutoff are all excluded. An empty corpus produces an empty lexicon.
        """
        spark = documents.sparkSession
        vocabulary_bc = spark.sparkContext.broadcast(Vocabulary.load(tokenizer_path))
        counts_df = count_strings(
            select_id_and_text(documents), lambda texts: split_words(texts)[0]
        )
        is_eligible = (col("count") > 1) & (
            octet_length("word") <= MAX_LEXICON_WORD_BYTES
        )
        top_words_df = most_frequent(
            materialize(counts_df.filter(is_eligible), "word-counts"), lexicon_words
        )
        top_words_df = top_words_df.select(col("word").cast("binary"))

        def merge_words(batch: pa.RecordBatch) -> Columns:
            return [
                batch["word"],
                [vocabulary_bc.value.merge(w) for w in batch["word"].to_pylist()],
            ]

        entries_df = map_batches(
            top_words_df, merge_words, "word binary, ids array<int>", "word"
        )
        # The lexicon's size is bounded, so one task can build it. Only the compact serialised
        # file is collected to the driver.
        sorted_df = entries_df.repartition(1).sortWithinPartitions("word")
        lexicon_rows = map_partitions(
            sorted_df, _compile_lexicon, "content binary"
        ).collect()
        content = (
            bytes(lexicon_rows[0].content)
            if lexicon_rows
            else Transducer.compile([]).to_bytes()
        )
        uri = write_shared_file(spark, "lexicon", ".fst", content)
        spark.sparkContext.addFile(uri)
        return cls(vocabulary_bc, uri.rsplit("/", 1)[1])

    def encode(self, documents: DataFrame) -> DataFrame:
        """Return each row's `doc_id` and the token `ids` of its full text.

        Null or empty text produces no ids. Special tokens in the text map to their ids, and none
        are added. Rows are encoded independently, so duplicate rows and null ids are preserved.
        """

        def encode_rows(batch: pa.RecordBatch) -> Columns:
            return [batch["doc_id"], self.encode_batch(batch["text"])]

        schema = "doc_id long, ids array<int>"
        return map_batches(
            select_id_and_text(documents), encode_rows, schema, max_bytes=_BATCH_BYTES
        )

    def decode(self, encoded_df: DataFrame) -> DataFrame:
        """Return each row's `doc_id` and the `text` decoded from `ids`, including special tokens.

        Null lists decode to empty text, unknown ids are skipped and invalid UTF-8 becomes U+FFFD.
        """

        def decode_partition(batches: Batches) -> Iterator[Columns]:
            for batch in batches:
                yield [batch["doc_id"], self.vocabulary.value.decode(batch["ids"])]

        ids_df = encoded_df.selectExpr(
            "CAST(doc_id AS long)", "CAST(ids AS array<int>)"
        )
        return map_partitions(ids_df, decode_partition, "doc_id long, text string")

    def round_trip(self, documents: DataFrame) -> DataFrame:
        """Encode and decode in one pass, returning `doc_id`, `ids` and the `decoded` text."""

        def round_trip_batch(batch: pa.RecordBatch) -> Columns:
            ids = self.encode_batch(batch["text"])
            return [batch["doc_id"], ids, self.vocabulary.value.decode(ids)]

        schema = "doc_id long, ids array<int>, decoded string"
        return map_batches(
            select_id_and_text(documents),
            round_trip_batch,
            schema,
            max_bytes=_BATCH_BYTES,
        )

    def encode_batch(self, texts: pa.Array) -> pa.ListArray:
        """Encode texts inside a task."""
        lexicon = Transducer.open(SparkFiles.get(self.lexicon_file))
        return encode_texts(texts, self.vocabulary.value, lexicon, self._merge)

    @cached_property
    def _merge(self) -> MergeFn:
        """The memoised merge function.

        Each task deserialises its own codec, so the cache is shared by all batches in that task.
        """
        return memoise_merge(self.vocabulary.value.merge)


def memoise_merge(merge: MergeFn, cache_size: int = _WORD_CACHE_SIZE) -> MergeFn:
    """Wrap `merge` in an LRU cache. Words over `MAX_LEXICON_WORD_BYTES` bypass the cache."""
    cached_merge = lru_cache(cache_size)(merge)
    return lambda word: (
        cached_merge(word) if len(word) <= MAX_LEXICON_WORD_BYTES else merge(word)
    )


def encode_texts(
    texts: pa.Array,
    vocabulary: Vocabulary,
    lexicon: Transducer,
    merge: MergeFn | None = None,
) -> pa.ListArray:
    """Encode texts to token ids. Each distinct word is looked up once, and merged on a miss."""
    segments, special_ids, text_offsets = _split_on_special_tokens(
        texts, vocabulary.special_ids
    )
    words, word_offsets = split_words(segments)
    words = words.view(pa.binary()).dictionary_encode()

    in_lexicon, ids, offsets = lexicon.translate(words.dictionary)
    merged_ids = list(
        map(merge or vocabulary.merge, words.dictionary.filter(~in_lexicon).to_pylist())
    )
    starts, lengths = offsets[:-1], np.diff(offsets)
    lengths[~in_lexicon] = [len(word_ids) for word_ids in merged_ids]
    starts[~in_lexicon] = len(ids) + lengths_to_offsets(lengths[~in_lexicon])[:-1]
    ids = np.append(
        ids, np.array([n for word_ids in merged_ids for n in word_ids], ids.dtype)
    ).view(np.int32)

    word_indices = words.indices.to_numpy()
    ids = ids[ranges(starts[word_indices], lengths[word_indices])]
    segment_offsets = lengths_to_offsets(lengths[word_indices])[word_offsets]
    has_special = special_ids >= 0
    ids = np.insert(ids, segment_offsets[1:][has_special], special_ids[has_special])
    return to_list_column(
        ids, (segment_offsets + lengths_to_offsets(has_special))[text_offsets]
    )


def _split_on_special_tokens(
    texts: pa.Array, special_ids: dict[str, int]
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split texts on special tokens.

    Returns the segments, the id of the special token following each segment (-1 if none), and each
    text's offset into the segments.
    """
    pattern = "|".join(map(re.escape, sorted(special_ids, key=len, reverse=True)))
    if not pattern or not pc.any(pc.match_substring_regex(texts, pattern)).as_py():
        return texts, np.full(len(texts), -1), np.arange(len(texts) + 1)
    split_texts = [re.split(f"({pattern})", text) for text in texts.to_pylist()]
    segments = pa.array(
        [segment for parts in split_texts for segment in parts[::2]], pa.string()
    )
    trailing_ids = [
        special_ids.get(token, -1)
        for parts in split_texts
        for token in [*parts[1::2], None]
    ]
    return (
        segments,
        np.array(trailing_ids),
        lengths_to_offsets([len(parts) // 2 + 1 for parts in split_texts]),
    )


def _compile_lexicon(batches: Batches) -> Iterator[Columns]:
    entries = (entry for batch in batches for entry in zip(*batch.to_pydict().values()))
    yield [[Transducer.compile(entries).to_bytes()]]
