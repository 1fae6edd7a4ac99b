"""Corpus pipeline that filters, deduplicates, decontaminates and tokenizes raw documents.

Each stage takes the Spark session, the previous stage's output, and the input directory containing
the auxiliary tables `labels` and `benchmark`. Every stage except the last returns documents with
all input columns preserved. Texts are never truncated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import sha2, size

from taxaledger.llm.bpe import BpeCodec
from taxaledger.llm.decontamination import drop_contaminated
from taxaledger.llm.line_dedup import drop_repeated_runs, find_original_texts
from taxaledger.llm.near_dedup import drop_near_duplicates
from taxaledger.llm.queries import fit_toxicity, read_corpus_table, tokenizer_path
from taxaledger.workspace import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled texts in `sf_dir`.

    Null text is scored as empty, and a score of exactly 0.5 counts as toxic. Duplicate rows get
    the same result.
    """
    return fit_toxicity(spark, sf_dir).drop_toxic(docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate runs of lines, and drop documents that become empty as a result.

    A shared run is kept in the document with the lowest id. Null and empty texts are unchanged, and
    rows with the same id have the same lines removed. `n_chars`, if present, is recomputed.
    """
    deduped_df = drop_repeated_runs(docs, drop_emptied=True)
    length = F.length("text").cast("long")
    return (
        deduped_df.withColumn("n_chars", length)
        if "n_chars" in docs.columns
        else deduped_df
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate group (80% overlap of 5-word shingles).

    Line deduplication can mask the similarity of an edited copy, so documents with removed lines
    are compared using both their current and original text. Null texts and texts without words
    never match and are kept. Rows with the same id are kept or dropped together.
    """
    originals_df = find_original_texts(
        docs, read_corpus_table(spark, sf_dir, "documents")
    )
    return drop_near_duplicates(docs, versions=originals_df)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item, allowing edits to up to 20% of its words.

    Null and empty texts are kept. Duplicate rows get the same result.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token `ids`, token count and the SHA-256 of the decoded text.

    Null and empty texts have no tokens. Duplicate rows are kept, and other columns are dropped.
    """
    encoded_df = BpeCodec.compile(docs, tokenizer_path()).round_trip(docs)
    return encoded_df.select(
        "doc_id",
        "ids",
        size("ids").cast("long").alias("n_tokens"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("minhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_contaminated),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each result to shared storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
