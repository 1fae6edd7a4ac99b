"""Tests for line deduplication against hand-computed cases and a brute-force reference."""

import random

import pytest

from taxaledger.llm import line_dedup
from taxaledger.llm.line_dedup import drop_repeated_runs
from taxaledger.workspace import materialize
from tests.compare import assert_rows
from tests.llm.corpora import documents, random_words

PASSAGE = " ".join(random_words(1, 50))


def brute_force_line_dedup(rows, min_lines, min_words):
    """Deduplicate by checking every run of consecutive lines in every document, in corpus order."""
    seen, result = set(), []
    for doc_id, text in sorted(rows):
        lines, deleted = text.split("\n"), set()
        for start in range(len(lines)):
            for end in range(start + 1, len(lines) + 1):
                run = tuple(lines[start:end])
                meets_threshold = (
                    len(run) >= min_lines or len(" ".join(run).split()) >= min_words
                )
                if meets_threshold and run in seen:
                    deleted.update(range(start, end))
                seen.add(run)
        result.append(
            (
                doc_id,
                "\n".join(line for i, line in enumerate(lines) if i not in deleted),
            )
        )
    return result


@pytest.mark.parametrize(("min_lines", "min_words"), [(3, 6), (5, 9), (1, 50)])
def test_matches_brute_force(spark, as_if_large, min_lines, min_words):
    rng = random.Random(min_lines)
    line_pool = [
        " ".join(random_words(seed, 1 + seed % 4 + 5 * (seed == 0)))
        for seed in range(7)
    ]
    rows = [
        (n, "\n".join(rng.choices(line_pool, k=rng.randint(1, 25)))) for n in range(80)
    ]
    deduped_df = drop_repeated_runs(documents(spark, rows), min_lines, min_words)
    assert_rows(
        deduped_df.select("doc_id", "text"),
        brute_force_line_dedup(rows, min_lines, min_words),
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (1, f"a\nb\nc\nd\n{PASSAGE}"),
        (2, "own\n\n a \r\n\nb\nc\n\nend"),
        (3, "a\nb\nother\nc\nd"),
        (4, f"intro\n{PASSAGE}"),
        (4, f"intro\n{PASSAGE}"),
        (5, "b\nc\nd"),
        (6, None),
        (7, ""),
        (8, "\n\n\n\n\n\n\n"),
        (9, "again\n" * 20_000 + "last"),
        (None, "a\nb\nc"),
    ]
    docs_df = documents(spark, rows)
    deduped_df = drop_repeated_runs(docs_df, report_as="cuts")
    assert deduped_df.columns == [*docs_df.columns, "cuts"]
    expected = [
        (1, rows[0][1], (), ()),
        (2, "own\n\n\nend", (2,), (5,)),
        (3, rows[2][1], (), ()),
        (4, "intro", (1,), (1,)),
        (4, "intro", (1,), (1,)),
        (5, "", (0,), (2,)),
        (6, None, (), ()),
        (7, "", (), ()),
        (8, rows[8][1], (), ()),
        (9, "again\nlast", (1,), (19_999,)),
        (None, "a\nb\nc", (), ()),
    ]
    assert_rows(
        deduped_df.select("doc_id", "text", "cuts.first", "cuts.last"), expected
    )


def test_removes_same_line_ranges_from_texts_sharing_a_doc_id(spark):
    docs_df = documents(spark, [(1, "a\nb\nc"), (2, "x\na\nb\nc"), (2, "y\nz")])
    deduped_df = drop_repeated_runs(docs_df).select("doc_id", "text")
    assert_rows(deduped_df, [(1, "a\nb\nc"), (2, "x"), (2, "y")])


def test_drops_only_documents_emptied_by_deduplication(spark):
    docs_df = documents(spark, [(1, PASSAGE), (2, PASSAGE + "\n"), (3, ""), (4, None)])
    assert_rows(
        drop_repeated_runs(docs_df, drop_emptied=True).select("doc_id"),
        [(1,), (3,), (4,)],
    )


def test_handles_empty_input_and_uses_no_python_udfs(spark, monkeypatch):
    intermediate_dfs = []

    def materialize_spy(df, label):
        intermediate_dfs.append(df)
        return materialize(df, label)

    monkeypatch.setattr(line_dedup, "materialize", materialize_spy)
    result_df = drop_repeated_runs(documents(spark, []))
    assert result_df.count() == 0
    for df in [*intermediate_dfs, result_df]:
        plan = df._jdf.queryExecution().analyzed().toString()
        assert not any(keyword in plan for keyword in ("Python", "Pandas", "Arrow"))
