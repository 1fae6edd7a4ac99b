"""Queries that run each operator with production settings on a full table in an input directory."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, coalesce, col, length, lit, sha2, size

from taxaledger.llm.alignment import score_alignments
from taxaledger.llm.bpe import BpeCodec
from taxaledger.llm.chat_format import format_conversations
from taxaledger.llm.collocations import mine_collocations
from taxaledger.llm.decontamination import flag_contaminated
from taxaledger.llm.exact_dedup import find_exact_duplicates
from taxaledger.llm.html_extraction import extract_main_text
from taxaledger.llm.labelled import in_fold, with_labels
from taxaledger.llm.language_id import LanguageIdentifier
from taxaledger.llm.language_model import score_documents
from taxaledger.llm.line_dedup import drop_repeated_runs
from taxaledger.llm.near_dedup import find_near_duplicates
from taxaledger.llm.quality import QualityModel
from taxaledger.llm.shingles import SimilarityConfig
from taxaledger.llm.tokenizer_pair import TokenizerPair
from taxaledger.llm.toxicity import ToxicityModel

TOKENIZER_FILE = "byte_bpe_50k.json"
PIECE_TOKENIZER_FILE = "piece_bpe_32k.model"


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read `documents`, `labels`, `benchmark`, `pages` or `conversations`."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def tokenizer_path(
    tokenizer_dir: str | None = None, file: str = TOKENIZER_FILE
) -> Path:
    """Return the path to a production tokenizer in `tokenizer_dir` (default: `$TOKENIZER_DIR`)."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], file)


def fit_toxicity(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity model on the labelled documents, holding out one of five folds."""
    documents = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_corpus_table(spark, data_dir, "labels").filter(~_toxicity_fold())
    return ToxicityModel.fit(with_labels(documents, labels, "toxic"))


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the article text from each page."""
    return extract_main_text(read_corpus_table(spark, data_dir, "pages"))


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, classifying scores of at least 0.5 as toxic."""
    scores = fit_toxicity(spark, data_dir).score(
        read_corpus_table(spark, data_dir, "documents")
    )
    return _with_prediction(scores, _toxicity_fold(), threshold=0.5)


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the runs of lines that occur earlier in the corpus."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return drop_repeated_runs(
        documents.select("doc_id", "text"), report_as="removed_runs"
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the benchmark items in each document, allowing edits to up to 20% of an item."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return flag_contaminated(documents, read_corpus_table(spark, data_dir, "benchmark"))


def chat_formatting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as ChatML, repairing roles so that user and assistant alternate."""
    return format_conversations(read_corpus_table(spark, data_dir, "conversations"))


def minhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster at 80% similarity of 4-word shingles."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return find_near_duplicates(
        documents, SimilarityConfig(shingle_words=4, percent=80)
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log probability under a model trained on six of seven folds."""
    return score_documents(
        read_corpus_table(spark, data_dir, "documents"), in_fold(7, 2)
    )


def quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for quality, classifying scores of at least 0.7 as high quality.

    Length is the only metadata feature, so language and source names cannot bias the score.
    """
    held_out = in_fold(4, 2)
    documents = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "text", coalesce(length("text"), lit(0)).alias("n_chars")
    )
    labels = read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    model = QualityModel.fit(
        with_labels(documents, labels, "quality"), metadata=["n_chars"]
    )
    return _with_prediction(model.score(documents), held_out, threshold=0.7)


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group size and the document kept from that group."""
    return find_exact_duplicates(read_corpus_table(spark, data_dir, "documents"))


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    documents = read_corpus_table(spark, data_dir, "documents")
    codec = BpeCodec.compile(documents, tokenizer_path(tokenizer_dir))
    return codec.round_trip(documents).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def tokenizer_alignment(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Score the alignment between each document's byte-level and SentencePiece tokens."""
    paths = (
        tokenizer_path(tokenizer_dir, file)
        for file in (TOKENIZER_FILE, PIECE_TOKENIZER_FILE)
    )
    documents = read_corpus_table(spark, data_dir, "documents")
    return score_alignments(documents, TokenizerPair.load(*paths))


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each language's top 2,000 collocations of 2-5 words with at least 100 occurrences."""
    return mine_collocations(read_corpus_table(spark, data_dir, "documents"))


def language_identification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's languages with a model trained on three of four folds."""
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold(4, 2)
    predictions = LanguageIdentifier.fit(documents.filter(~held_out)).identify(
        documents
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "languages"
    )


def _toxicity_fold() -> Column:
    return in_fold(5, 0)


def _with_prediction(
    scores: DataFrame, held_out: Column, threshold: float
) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scores.select("doc_id", held_out.alias("held_out"), "score", predicted)
