"""Deduplicate runs of lines by winnowing, using only built-in Spark functions.

A *window* is the shortest run that starts at a line and is long enough to be removed. Winnowing
(Schleimer, Wilkerson and Aiken, 2003) takes the line with the lowest hash in each window as a
fingerprint. Every removable run contains a window, so all its occurrences share a fingerprint.

Positions that share a fingerprint form a one-line match. The match is extended backwards and
forwards, and at each extent the positions are regrouped by the lines they cover. Each position is
joined only to the first occurrence in its group, so the number of matches is linear rather than
quadratic in the documents sharing a line. Extension stops at `min_lines` lines: a longer run
contains more fingerprints, whose extended matches overlap and merge into the full run.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_prepend,
    array_size,
    arrays_zip,
    btrim,
    coalesce,
    col,
    collect_set,
    flatten,
    get,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from taxaledger.llm.filters import join_decisions, join_groups, unique_column_name
from taxaledger.operators.joins import skew_aware_join, shuffle_join
from taxaledger.workspace import materialize

_WHITESPACE_CHARS = " \t\x0b\x0c\r"


def drop_repeated_runs(
    documents: DataFrame,
    min_lines: int = 3,
    min_words: int = 50,
    drop_emptied: bool = False,
    report_as: str | None = None,
) -> DataFrame:
    """Remove the lines found by `find_repeated_runs` from each document, preserving all columns.

    A null text stays null, and a text with every line removed becomes empty. With `drop_emptied`,
    documents reduced to whitespace are dropped. `report_as` names a column for the removed runs.
    Rows with the same id are treated as copies of one document and have the same lines removed.
    """
    runs_col = unique_column_name(documents, "_runs")
    repeated_runs = find_repeated_runs(
        documents, min_lines, min_words
    ).withColumnRenamed("runs", runs_col)
    joined = join_decisions(
        documents, materialize(repeated_runs, "repeated-runs"), "left"
    )
    runs = col(runs_col)
    deduped = joined.withColumn(
        "text", when(runs.isNull(), col("text")).otherwise(_remove_runs(runs))
    )
    if drop_emptied:
        deduped = deduped.filter(runs.isNull() | col("text").rlike(r"\S"))
    if report_as:
        deduped = deduped.withColumn(report_as, coalesce(runs, array()))
    return deduped.drop(runs_col)


def find_original_texts(documents: DataFrame, originals: DataFrame) -> DataFrame:
    """Return the `doc_id` and `text` from `originals` for the `documents` that had lines removed.

    An original is excluded if the document's text is unchanged or has a line not in the original.
    """

    def hash_texts(df: DataFrame, hash_col: str) -> DataFrame:
        return df.select("doc_id", xxhash64("text").alias(hash_col))

    hashes = shuffle_join(
        hash_texts(documents, "now"), hash_texts(originals, "once"), "doc_id", "inner"
    )
    changed_ids = materialize(
        hashes.filter("now != once").select("doc_id").distinct(), "cut-ids"
    )
    before = skew_aware_join(
        originals.select("doc_id", "text"), changed_ids, "doc_id", "left_semi"
    )
    after = skew_aware_join(
        documents.selectExpr("doc_id", "text AS rest"),
        changed_ids,
        "doc_id",
        "left_semi",
    )
    added_lines = array_except(split("rest", "\n"), split("text", "\n"))
    pairs = shuffle_join(before, after, "doc_id", "inner").filter(
        array_size(added_lines) == 0
    )
    return materialize(pairs.drop("rest"), "uncut")


def find_repeated_runs(
    documents: DataFrame, min_lines: int = 3, min_words: int = 50
) -> DataFrame:
    """Return the `runs` of lines that duplicate an earlier run, for each `doc_id` that has any.

    A run needs at least `min_lines` lines or `min_words` words, and is identified by its zero-based
    `first` and `last` line numbers. Earlier means in a document with a lower id, or starting on an
    earlier line of the same one. Lines are split on line feeds and trimmed before comparison.
    Blank lines are ignored when comparing, and belong to a run only if they fall inside it.

    Null and empty texts have no runs. Rows with a null id cannot be ordered, so they count as
    neither duplicates nor first occurrences.
    """
    if min_lines < 1 or min_words < 1:
        raise ValueError("min_lines and min_words must be at least 1")
    lines = materialize(_hash_lines(documents, min_words), "line-hashes")
    positions = materialize(
        _compute_fingerprints(lines, min_lines, min_words), "fingerprints"
    )
    shared_fingerprints = (
        positions.groupBy("fingerprint").agg(F.count("*").alias("n")).filter("n > 1")
    )
    candidates = join_groups(
        positions, materialize(shared_fingerprints, "shared"), "fingerprint"
    )
    matches = materialize(_extend_matches(candidates, min_lines, min_words), "matches")

    location = struct("doc_id", "start")
    first_occurrences = matches.groupBy("content").agg(
        F.min(location).alias("origin"), F.count("*").alias("n")
    )
    duplicate_groups = materialize(first_occurrences.filter("n > 1"), "origins")
    occurrences = join_groups(matches, duplicate_groups, "content")
    return _merge_matches(occurrences.filter(location != col("origin")))


def _hash_lines(documents: DataFrame, min_words: int) -> DataFrame:
    """Return each document's non-blank `lines`: `hash`, `number` and `words` (max `min_words`)."""

    def to_line_struct(line: Column, line_number: Column) -> Column:
        word_count = size(split(line, r"\s+", min_words))
        fields = (
            xxhash64(line).alias("hash"),
            line_number.alias("number"),
            word_count.alias("words"),
        )
        return when(line != "", struct(*fields))

    trimmed = transform(
        split("text", "\n"), lambda line: btrim(line, lit(_WHITESPACE_CHARS))
    )
    return documents.filter(col("doc_id").isNotNull() & (col("text") != "")).select(
        "doc_id", array_compact(transform(trimmed, to_line_struct)).alias("lines")
    )


def _compute_fingerprints(
    lines: DataFrame, min_lines: int, min_words: int
) -> DataFrame:
    """Return a row per window minimum: its `position` among non-blank lines and its neighbours."""

    def find_window_minimum(_: Column, start: Column) -> Column:
        def add_line(window: Column, line: Column) -> Column:
            new_position = when(line.hash <= window.lowest, start + window.lines)
            extended = struct(
                least(line.hash, window.lowest).alias("lowest"),
                new_position.otherwise(window.position).alias("position"),
                (window.lines + 1).alias("lines"),
                (window.words + line.words).alias("words"),
            )
            return when(window.words < min_words, extended).otherwise(window)

        def get_position_if_complete(window: Column) -> Column:
            is_complete = (window.lines == min_lines) | (window.words >= min_words)
            return when(is_complete, window.position)

        empty_window = struct(
            lit(2**63 - 1).alias("lowest"),
            *(lit(0).alias(name) for name in ("position", "lines", "words")),
        )
        return aggregate(
            F.slice("lines", start + 1, min_lines),
            empty_window,
            add_line,
            get_position_if_complete,
        )

    def with_neighbours(position: Column) -> Column:
        lines_before = least(position, lit(min_lines - 1))
        return struct(
            get("lines", position).hash.alias("fingerprint"),
            position.alias("position"),
            lines_before.alias("before"),
            F.slice(
                "lines", position - lines_before + 1, lines_before + min_lines
            ).alias("around"),
        )

    minima = array_distinct(array_compact(transform("lines", find_window_minimum)))
    return lines.select("doc_id", inline(transform(minima, with_neighbours)))


def _extend_matches(positions: DataFrame, min_lines: int, min_words: int) -> DataFrame:
    """Extend each match in both directions and keep the extents long enough to be removed."""
    extents = [
        struct(
            lit(lookback).alias("back"), lit(lookback + 1 + lookahead).alias("length")
        )
        for lookback in range(min_lines)
        for lookahead in range(min_lines - lookback)
    ]
    offset = col("before") - col("back")
    length = col("length")
    run = col("run")
    word_count = aggregate(run.words, lit(0), lambda total, count: total + count)
    return (
        positions.select("*", inline(array(*extents)))
        .filter((offset >= 0) & (offset + length <= size("around")))
        .withColumn("run", F.slice("around", greatest(offset, lit(0)) + 1, length))
        .filter((length == min_lines) | (word_count >= min_words))
        .select(
            "doc_id",
            run.hash.alias("content"),
            (col("position") - col("back")).alias("start"),
            run.number.alias("numbers"),
        )
    )


def _merge_matches(matches: DataFrame) -> DataFrame:
    """Merge each document's overlapping and adjacent matches into maximal runs."""
    exploded = matches.select(
        "doc_id", "start", posexplode("numbers").alias("step", "number")
    )
    line = struct((col("start") + col("step")).alias("position"), "number")
    duplicate_lines = exploded.groupBy("doc_id").agg(
        sort_array(collect_set(line)).alias("lines")
    )

    def find_boundaries(direction: int) -> Column:
        def is_boundary(line: Column, index: Column) -> Column:
            return ~get("lines", index + direction).position.eqNullSafe(
                line.position + direction
            )

        return F.filter("lines", is_boundary).number

    runs = arrays_zip(
        find_boundaries(-1).alias("first"), find_boundaries(1).alias("last")
    )
    return duplicate_lines.select("doc_id", runs.alias("runs"))


def _remove_runs(runs: Column) -> Column:
    """Return `text` without the lines in `runs`, which must be sorted and disjoint."""

    def join_remaining_lines(lines: Column) -> Column:
        starts = array_prepend(transform(runs, lambda run: run.last + 1), 0)
        ends = array_append(runs.first, size(lines))
        segments = zip_with(
            starts, ends, lambda a, b: F.slice(lines, a + 1, greatest(a, b) - a)
        )
        return array_join(flatten(segments), "\n")

    # Passing the lines through a lambda splits the text once rather than once per run.
    return transform(array(split("text", "\n")), join_remaining_lines)[0]
