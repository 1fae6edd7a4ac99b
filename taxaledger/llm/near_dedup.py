"""Cluster near-duplicate documents using bottom-k MinHash sketches.

1. Sketch each text as the k smallest values of one hash function over its shingles. Texts with
   identical word sequences are deduplicated to one representative.
2. Build a posting list for each sketch hash. Similar texts share many hashes, so each text can
   skip its longest posting lists and still find every match in a shorter one. This prevents
   boilerplate from generating candidates.
3. Merge posting lists with the same minimum id into a candidate *bucket*, and split it into blocks
   of bounded size. Within a block, estimate each pair's similarity from the sketch of its union,
   verify it on the full sets, and emit only the edges that merge two clusters.
4. A multi-block bucket that still contains several clusters is *unresolved*. Re-index its texts on
   their full shingle sets, rarest shingles first. This prefix filter is exact and separates texts
   that only share a template.
5. In the remaining buckets, compare the texts outside the largest cluster against all blocks. Work
   is therefore linear for a large near-duplicate cluster, and no posting list is ever truncated.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from taxaledger.llm.arrays import to_list_column
from taxaledger.llm.filters import join_decisions, join_groups
from taxaledger.llm.shingles import (
    ShingleComparator,
    SimilarityConfig,
    hashed_shingles,
    word_digests,
)
from taxaledger.llm.tasks import Columns, select_id_and_text, map_batches, map_groups
from taxaledger.llm.words import TokenisedTexts
from taxaledger.operators.frames import union_tables
from taxaledger.operators.graphs import connected_components
from taxaledger.operators.joins import skew_aware_join, shuffle_join
from taxaledger.workspace import materialize, materialize_and_count

# Minimum size in bytes counted for each text, which bounds the number of texts per block.
_MIN_WEIGHT = 4096


def find_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_bytes: int = 2 << 20,
) -> DataFrame:
    """Match documents with similar shingle sets and cluster them into connected components.

    Texts are tokenised on ASCII whitespace, with A-Z lower-cased. A text shorter than one shingle
    uses its whole word sequence as its only shingle. A null or blank text has no shingles and
    never matches.

    Returns one row per input row: `doc_id`, `n_shingles`, `component_id` (the minimum id in the
    component) and `kept` (whether that equals `doc_id`). Rows with the same id are treated as
    versions of one document: any of them can match, and all get the same `component_id` and `kept`.
    Rows with a null id never match and are kept. Each task compares at most two blocks of about
    `block_bytes` of text.
    """
    texts = select_id_and_text(documents)
    shingle_words = similarity.shingle_words
    sketches = materialize(
        _compute_sketches(texts, shingle_words, similarity.sketch_size), "sketches"
    )
    valid_sketches = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    duplicates = materialize(_copies(valid_sketches), "copies")

    members = materialize(
        _find_candidate_buckets(valid_sketches, duplicates, similarity),
        "neighbourhoods",
    )
    blocks = materialize(_split_into_blocks(members, block_bytes), "blocks")
    candidate_ids = blocks.select("doc_id").distinct()
    candidates = materialize(
        join_decisions(texts, candidate_ids, "left_semi"), "candidates"
    )

    edges = _compare_tiles(_build_intra_block_tiles(blocks), candidates, similarity)
    clusters = connected_components(
        edges.unionByName(duplicates.drop("digest").toDF("a", "b"))
    )
    labelled = _with_cluster_labels(sketches.select("doc_id", "n_shingles"), clusters)
    unresolved_ids = (
        _find_unresolved_members(blocks.filter("blocks > 1"), clusters)
        .select("doc_id")
        .distinct()
    )
    unresolved_ids, n_unresolved = materialize_and_count(unresolved_ids, "crowded")
    if n_unresolved:
        shingle_sets = materialize(
            _compute_sketches(
                join_decisions(candidates, unresolved_ids, "left_semi"), shingle_words
            ),
            "sets",
        )
        members = materialize(
            _find_prefix_buckets(shingle_sets, similarity.percent), "neighbourhoods"
        )
        unresolved_members = _find_unresolved_members(
            _split_into_blocks(members, block_bytes), clusters
        )
        tiles, n_unresolved = materialize_and_count(
            _build_unresolved_tiles(unresolved_members), "tiles"
        )
    if n_unresolved:
        merges = connected_components(_compare_tiles(tiles, candidates, similarity))
        merged = skew_aware_join(labelled, merges.toDF("label", "merged"), "label")
        labelled = merged.withColumn("label", coalesce("merged", "label"))
    return labelled.selectExpr(
        "doc_id", "n_shingles", "label AS component_id", "doc_id <=> label AS kept"
    )


def drop_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    versions: DataFrame | None = None,
) -> DataFrame:
    """Keep the document with the minimum id in each cluster, preserving all columns.

    `versions` provides additional texts for some of the documents, which are also used for matching.
    """
    texts = union_tables(
        select_id_and_text(df) for df in (documents, versions) if df is not None
    )
    duplicate_ids = (
        find_near_duplicates(texts, similarity).filter("NOT kept").select("doc_id")
    )
    return join_decisions(
        documents, materialize(duplicate_ids.distinct(), "dropped"), "left_anti"
    )


def _compute_sketches(
    texts: DataFrame, shingle_words: int, size: int | None = None
) -> DataFrame:
    """Compute each text's `size` smallest shingle hashes, or all of them if `size` is None."""

    def sketch_batch(batch: pa.RecordBatch) -> Columns:
        words = TokenisedTexts.split(batch["text"])
        shingle_sets = hashed_shingles(words, shingle_words)
        sketches = shingle_sets.lowest(size) if size else shingle_sets
        weights = np.maximum(pc.binary_length(batch["text"]).to_numpy(), _MIN_WEIGHT)
        sketch_column = to_list_column(sketches.values, sketches.offsets)
        return [
            batch["doc_id"],
            shingle_sets.sizes,
            weights,
            word_digests(words),
            sketch_column,
        ]

    schema = (
        "doc_id long, n_shingles long, weight long, digest binary, sketch array<long>"
    )
    return map_batches(texts, sketch_batch, schema)


def _copies(sketches: DataFrame) -> DataFrame:
    """Map each duplicate `doc_id` to its `original`, the minimum id with the same word digest."""
    digests = sketches.select("doc_id", "digest")
    groups = digests.groupBy("digest").agg(
        F.min("doc_id").alias("original"), count("*").alias("n")
    )
    duplicate_groups = materialize(groups.filter("n > 1"), "equal-texts")
    joined = join_groups(digests, duplicate_groups, "digest")
    return joined.filter("doc_id != original").select("doc_id", "original", "digest")


def _find_candidate_buckets(
    sketches: DataFrame, duplicates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Bucket each deduplicated text by the `leader` (minimum id) of every posting list it must probe.

    Similar sets share at least `min_overlap` sketch hashes. With hashes ordered by posting list
    length, their rarest shared hash is never among either set's `min_overlap - 1` most frequent.
    """
    min_overlap = least(
        _ceil_shingle_fraction(similarity.percent, 100), lit(similarity.min_shared)
    )
    leaders = array_distinct(F.slice("lists.leader", min_overlap, F.size("lists")))
    deduplicated = shuffle_join(
        sketches.drop("sketch"), duplicates, ["doc_id", "digest"], "left_anti"
    )
    with_sizes = shuffle_join(
        _posting_lists_by_doc(sketches), deduplicated, "doc_id", "inner"
    )
    return with_sizes.select(
        explode(leaders).alias("leader"), "doc_id", "weight"
    ).distinct()


def _find_prefix_buckets(shingle_sets: DataFrame, percent: int) -> DataFrame:
    """Like `_find_candidate_buckets`, but on full sets, with the prefix filter of Xiao et al. (2008).

    Similar sets overlap in at least `percent` percent of the larger set and a higher fraction of
    the smaller. Their rarest shared shingle must therefore fall in a shorter prefix of one of them.
    """
    overlap_if_larger = _ceil_shingle_fraction(percent, 100)
    overlap_if_smaller = _ceil_shingle_fraction(2 * percent, 100 + percent)
    prefix = posexplode(
        F.slice("lists.value", overlap_if_larger, F.size("lists"))
    ).alias("place", "value")
    with_sizes = shuffle_join(
        _posting_lists_by_doc(shingle_sets),
        shingle_sets.drop("sketch"),
        "doc_id",
        "inner",
    )
    in_short_prefix = (overlap_if_larger + col("place") >= overlap_if_smaller).alias(
        "is_rarest"
    )
    postings = with_sizes.select("*", prefix).select(
        "doc_id", "weight", "value", in_short_prefix
    )
    shared_postings = _filter_shared_postings(
        materialize(postings, "prefixes"), bool_or("is_rarest")
    )
    return shared_postings.select("leader", "doc_id", "weight").distinct()


def _posting_lists_by_doc(sketches: DataFrame) -> DataFrame:
    """Collect the posting `lists` each `doc_id` shares with other documents, longest first."""
    postings = sketches.select("doc_id", explode("sketch").alias("value"))
    posting_lists = sort_array(
        collect_set(struct("n", "value", "leader")), False
    ).alias("lists")
    return (
        _filter_shared_postings(postings, lit(True))
        .groupBy("doc_id")
        .agg(posting_lists)
    )


def _filter_shared_postings(postings: DataFrame, condition: Column) -> DataFrame:
    """Keep postings whose `value` has multiple ids and meets `condition`, adding `n` and `leader`."""
    is_shared = (condition & (F.min("doc_id") < F.max("doc_id"))).alias("is_shared")
    posting_stats = postings.groupBy("value").agg(
        count("*").alias("n"), F.min("doc_id").alias("leader"), is_shared
    )
    shared_values = materialize(
        posting_stats.filter("is_shared").drop("is_shared"), "inverted-lists"
    )
    return join_groups(postings, shared_values, "value")


def _ceil_shingle_fraction(numerator: int, denominator: int) -> Column:
    return expr(
        f"int((n_shingles * {numerator} + {denominator - 1}) DIV {denominator})"
    )


def _split_into_blocks(members: DataFrame, block_bytes: int) -> DataFrame:
    """Hash-partition each bucket into `blocks` blocks, with its minimum id as the `pivot`."""
    bucket_sizes = members.groupBy("leader").agg(
        count("*").alias("n"),
        ceil(F.sum("weight") / block_bytes).alias("blocks"),
        F.min("doc_id").alias("pivot"),
    )
    bucket_sizes = materialize(bucket_sizes.filter("n > 1"), "neighbourhood-sizes")
    block = pmod(xxhash64("doc_id"), "blocks").alias("block")
    with_sizes = join_groups(members, bucket_sizes, "leader")
    return with_sizes.select("leader", "doc_id", "pivot", block, "blocks")


def _build_intra_block_tiles(blocks: DataFrame) -> DataFrame:
    """Build one tile per block, replicating the pivot to connect its near duplicates across blocks."""
    return (
        blocks.select(
            "leader", "block", explode(array("doc_id", "pivot")).alias("doc_id")
        )
        .distinct()
        .selectExpr(
            "struct(leader, block) AS tile",
            "doc_id",
            "doc_id AS label",
            "true AS probes",
        )
    )


def _find_unresolved_members(blocks: DataFrame, classes: DataFrame) -> DataFrame:
    """Return the members of buckets that contain multiple clusters.

    Adds the label of the bucket's largest cluster (`main`) and the fraction of members `outside` it.
    """
    members = materialize(_with_cluster_labels(blocks, classes), "labelled")
    summary = (
        members.groupBy("leader", "label")
        .count()
        .groupBy("leader")
        .agg(F.max(struct("count", "label")).alias("main"), F.sum("count").alias("n"))
        .filter("main.count < n")
        .selectExpr(
            "leader", "n", "main.label AS main", "1 - main.count / n AS outside"
        )
    )
    return skew_aware_join(
        members, materialize(summary, "unsettled"), "leader", "inner", frequency="n"
    )


def _build_unresolved_tiles(rows: DataFrame) -> DataFrame:
    """Build tiles that pair the texts outside a bucket's largest cluster with each of its blocks."""
    rows = rows.withColumn("sides", ceil(col("blocks") * col("outside")))
    probes = rows.filter("label != main").withColumns(
        {"side": pmod(F.hash("doc_id"), "sides"), "probes": lit(True)}
    )
    probes = probes.withColumn("block", explode(sequence(lit(0), col("blocks") - 1)))
    targets = rows.withColumn("side", explode(sequence(lit(0), col("sides") - 1)))
    return probes.unionByName(targets.withColumn("probes", lit(False))).selectExpr(
        "struct(leader, block, side) AS tile", "doc_id", "label", "probes"
    )


def _with_cluster_labels(rows: DataFrame, classes: DataFrame) -> DataFrame:
    """Add a `label` column with the minimum id in each document's cluster."""
    joined = rows.join(classes.toDF("doc_id", "label"), "doc_id", "left")
    return joined.withColumn("label", coalesce("label", "doc_id"))


def _compare_tiles(
    tiles: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return spanning-forest edges (a, b) over the labels of each tile's `probes` and their matches."""

    def find_edges(tile: pa.Table) -> Columns:
        comparator = ShingleComparator(tile["text"].combine_chunks(), similarity)
        labels, edges = tile["label"].to_numpy().copy(), []
        unvisited = np.ones(len(labels), bool)
        for row in np.flatnonzero(tile["probes"].to_numpy()):
            unvisited[row] = False
            candidates = np.flatnonzero(unvisited & (labels != labels[row]))
            matches = (
                comparator.similar(row, candidates) if len(candidates) else candidates
            )
            if len(matches):
                min_label, *merged_labels = sorted({labels[row], *labels[matches]})
                edges += [(label, min_label) for label in merged_labels]
                labels[np.isin(labels, merged_labels)] = min_label
        return [[a for a, _ in edges], [b for _, b in edges]]

    tiles_with_text = texts.join(tiles.hint("shuffle_hash"), "doc_id")
    rows = tiles_with_text.select("tile.*", "label", "probes", "text")
    return map_groups(
        rows, tiles.select("tile.*").columns, find_edges, "a long, b long"
    )
