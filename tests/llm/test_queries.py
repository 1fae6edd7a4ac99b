"""Tests for the queries on sample tables and for the pipeline on a synthetic corpus."""

import html
import re

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col
from tokenizers import Tokenizer

import corpus_pipeline
from taxaledger.llm import queries, specs
from taxaledger.llm.line_dedup import find_original_texts
from tests.compare import assert_rows, to_tuples
from tests.llm.corpora import documents, random_words
from tests.llm.test_classifiers import abusive, clean


@pytest.fixture(scope="module")
def sample(data_root):
    return str(data_root / "sf0.01")


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.exact_dedup, specs.EXACT_DEDUP_SQL),
        (queries.minhash_near_dedup, specs.NEAR_DEDUP_SQL),
    ],
    ids=["exact", "near"],
)
def test_dedup_matches_reference_sql(spark, sample, query, statement):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample}/documents.parquet").create_view("documents")
        expected = connection.sql(statement)
        result_df = query(spark, sample)
        assert result_df.columns == expected.columns
        assert_rows(result_df, expected.fetchall())


@pytest.mark.parametrize(
    ("query", "mark"), [(queries.toxicity, "toxic"), (queries.quality, "quality")]
)
def test_classifier_held_out_accuracy_without_label_leakage(
    spark, sample, tmp_path, query, mark
):
    labels_df = queries.read_corpus_table(spark, sample, "labels")
    scores_df = query(spark, sample)
    held_out_df = scores_df.filter("held_out").join(labels_df, "doc_id")
    assert (
        held_out_df.agg(avg((col("predicted") == col(mark)).cast("int"))).first()[0]
        > 0.95
    )

    flip_expr = f"if(held_out, 1 - {mark}, {mark}) AS {mark}"
    flipped_df = labels_df.join(scores_df, "doc_id").selectExpr("doc_id", flip_expr)
    pq.write_table(flipped_df.toArrow(), tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{sample}/documents.parquet")
    assert_rows(query(spark, str(tmp_path)), to_tuples(scores_df))


def test_html_extraction_returns_article_text_blocks(spark, sample):
    def extract_article_text(page_html):
        blocks = re.split("<p>", re.search("(?s)<article>(.*)</article>", page_html)[1])
        block_words = (
            html.unescape(re.sub("<[^>]*>", " ", block)).split() for block in blocks
        )
        return "\n\n".join(" ".join(words) for words in block_words if words)

    pages = pq.read_table(f"{sample}/pages.parquet").to_pylist()
    expected = [(page["page_id"], extract_article_text(page["html"])) for page in pages]
    assert_rows(
        queries.html_extraction(spark, sample).select("page_id", "text"), expected
    )


def test_language_model_outperforms_unigram_baseline_on_held_out_texts(spark, sample):
    held_out_df = queries.language_model_scores(spark, sample).filter("held_out")
    score, base_score = held_out_df.agg(F.sum("score"), F.sum("base_score")).first()
    assert score > 0.95 * base_score


def test_pipeline_applies_every_stage(spark, tmp_path):
    duplicate_text, passage, benchmark_text = (
        " ".join(random_words(seed, 120)) for seed in (-1_001, -1_002, -1_003)
    )
    lines = [" ".join(random_words(-2_000 - n, 20)) for n in range(12)]
    texts = {n: abusive(n) if n % 4 == 0 else clean(n) for n in range(200)}
    texts |= {
        200: abusive(777),
        201: f"{passage}\nfirst",
        202: f"{clean(779)}\n{passage}",
        203: duplicate_text,
        204: duplicate_text,
        205: f"{duplicate_text} again",
        206: f"{clean(778)} {benchmark_text}",
        207: None,
        208: "\n".join(lines),
        209: "\n".join([*lines[:5], f"{lines[5]} edited", *lines[6:]]),
        210: "",
        211: " ".join(random_words(-1_004, 100_000)),
    }
    tables = {
        "documents": [
            {
                "doc_id": n,
                "text": text,
                "lang": None,
                "source": "s",
                "n_chars": 0,
                "score": "extra",
            }
            for n, text in [*texts.items(), (1, texts[1])]
        ],
        "labels": [{"doc_id": n, "toxic": int(n % 4 == 0)} for n in range(200)],
        "benchmark": [{"item_id": 1, "text": benchmark_text}],
    }
    for name, rows in tables.items():
        pq.write_table(pa.Table.from_pylist(rows), tmp_path / f"{name}.parquet")

    expected_texts = {
        n: texts[n]
        for n in [*(n for n in range(200) if n % 4), 201, 203, 208, 210, 211]
    }
    expected_texts |= {202: clean(779), 207: ""}
    tokenizer = Tokenizer.from_file(str(queries.tokenizer_path()))
    encoded_df = corpus_pipeline.run(spark, str(tmp_path)).select("doc_id", "ids")
    assert_rows(
        encoded_df,
        [
            (n, tuple(tokenizer.encode(expected_texts[n]).ids))
            for n in [*expected_texts, 1]
        ],
    )


def test_find_original_texts_ignores_unrelated_texts_with_same_id(spark):
    original_df = documents(
        spark, [(1, "a\nb\nc"), (2, "a\nb"), (3, "a"), (4, None), (5, "gone")]
    )
    current_df = documents(spark, [(1, "a\nc"), (2, "other"), (3, "a"), (4, "new")])
    assert_rows(find_original_texts(current_df, original_df), [(1, "a\nb\nc")])


def test_stages_preserve_schema_on_empty_input(spark, sample):
    docs_df = empty_df = queries.read_corpus_table(spark, sample, "documents").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == empty_df.dtypes
        docs_df = stage(spark, docs_df, sample)
    assert docs_df.count() == 0
