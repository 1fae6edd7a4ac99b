"""Main-text extraction from web pages using per-host consensus.

Pages on the same host share a few templates. Each page votes for the tag-and-class paths of its
highest-scoring containers, Spark aggregates the votes per host, and every page is then parsed again
using its host's consensus paths. This corrects pages where a long sidebar outscores a short article,
and also identifies boilerplate that recurs inside a site's articles.
"""

import zlib

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    greatest,
    lit,
    lower,
    nullif,
    regexp_extract,
    sort_array,
    struct,
)

from taxaledger.llm.html_page import Page
from taxaledger.llm.tasks import Columns, map_batches
from taxaledger.operators.frames import top_n_per_group
from taxaledger.operators.joins import skew_aware_join
from taxaledger.workspace import materialize

_ARTICLE_SCHEMA = "page_id long, url string, text string, n_chars long, path string, by_consensus boolean"
_VOTE_SCHEMA = "host string, content long, paths array<string>, inserts array<long>"
_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?(?:www\.)?([^/?#:\s]+)"
# A recurring insert needs at least 1/N of its host's insert votes, which caps them at N per host.
_INSERT_ODDS = 1_000


def extract_main_text(
    pages: DataFrame, min_votes: int = 2, min_share: float = 0.2
) -> DataFrame:
    """Return each row's `page_id`, `url`, extracted article `text` and text length `n_chars`.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles, hidden elements
    and reader comments are removed. Character references are decoded, whitespace within a block
    is collapsed to one space, and blocks are joined in document order, separated by a blank line.

    `path` is where the text was found, and `by_consensus` is whether that is a host consensus path.
    Each page uses its first matching path from `find_consensus_paths`. If none match, or its URL is
    null or has no host, it falls back to its own highest-scoring container. Null, empty or textless
    HTML yields empty text. Malformed markup is parsed leniently, duplicate rows are preserved and
    other columns are ignored.
    """
    consensus = materialize(
        find_consensus_paths(pages, min_votes, min_share), "host-paths"
    )
    joined = skew_aware_join(_with_host(pages), consensus, "host", frequency="pages")
    return map_batches(
        joined.drop("host", "pages"), _extract_articles, _ARTICLE_SCHEMA, "html"
    )


def find_consensus_paths(
    pages: DataFrame, min_votes: int = 2, min_share: float = 0.2
) -> DataFrame:
    """Return each `host`'s `pages` count, consensus `paths` by descending votes and `recurring` inserts.

    A path needs at least `min_votes` votes and `min_share` of its host's votes, which bounds the
    paths per host. Votes are deduplicated by extracted text so that a site's static boilerplate
    cannot win. Ties are broken by path sort order. An insert is recurring if it appears in more than
    `min_votes` distinct articles and in at least `min_share` of the host's articles.
    """
    if not 0 < min_share <= 1:
        raise ValueError("min_share must be above 0 and at most 1")
    pages_with_host = (
        _with_host(pages).filter("host IS NOT NULL").select("host", "html")
    )
    page_votes = materialize(
        map_batches(pages_with_host, _compute_votes, _VOTE_SCHEMA, "html"), "ballots"
    )
    votes = col("votes")
    article_count = count_distinct("content").alias("articles")
    host_stats = materialize(
        page_votes.groupBy("host").agg(count("*").alias("pages"), article_count),
        "hosts",
    )

    def select_top_choices(
        column: str, min_count: int, min_fraction: float
    ) -> DataFrame:
        distinct_votes = page_votes.select(
            "host", "content", explode(column).alias("choice")
        ).distinct()
        aggregated = distinct_votes.groupBy("host", "choice").agg(
            count("*").alias("votes")
        )
        vote_counts = materialize(aggregated, "votes")
        totals = (
            vote_counts.groupBy("host")
            .agg(F.sum(votes).alias("total"))
            .join(host_stats, "host")
        )
        top_choices = top_n_per_group(
            vote_counts, ["host"], [votes.desc(), "choice"], int(1 / min_fraction)
        )
        threshold = greatest(
            lit(min_count), min_fraction * col("total"), min_share * col("articles")
        )
        selected = (
            top_choices.join(totals, "host").filter(votes >= threshold).groupBy("host")
        )
        return selected.agg(
            sort_array(collect_list(struct("position", "choice"))).choice
        )

    paths = select_top_choices("paths", min_votes, min_share).toDF("host", "paths")
    recurring = select_top_choices("inserts", min_votes + 1, 1 / _INSERT_ODDS).toDF(
        "host", "recurring"
    )
    consensus = host_stats.join(paths, "host", "left").join(recurring, "host", "left")
    return consensus.filter(col("pages") >= min_votes).drop("articles")


def _with_host(pages: DataFrame) -> DataFrame:
    url = col("url").cast("string")
    return pages.select(
        col("page_id").cast("long").alias("page_id"),
        url.alias("url"),
        coalesce(col("html").cast("string"), lit("")).alias("html"),
        nullif(regexp_extract(lower(url), _HOST_PATTERN, 1), lit("")).alias("host"),
    )


def _compute_votes(batch: pa.RecordBatch) -> Columns:
    def compute_page_votes(html: str) -> tuple[int, list[str], list[int]]:
        page = Page(html)
        paths = page.best_paths()
        body = page.at(paths)
        return zlib.crc32(page.text(body).encode()), paths, page.inserts(body)

    return [
        batch["host"],
        *map(list, zip(*map(compute_page_votes, batch["html"].to_pylist()))),
    ]


def _extract_articles(batch: pa.RecordBatch) -> Columns:
    def extract_article(
        html: str, paths: list[str] | None, recurring: list[int] | None
    ) -> tuple:
        page = Page(html)
        consensus_body = page.at(paths or ())
        body = consensus_body or page.at(page.best_paths())
        text = page.text(body, set(recurring or ()))
        return (
            text,
            len(text),
            ">".join(body[0].path) if body else None,
            bool(consensus_body),
        )

    articles = map(
        extract_article,
        *(batch[name].to_pylist() for name in ("html", "paths", "recurring")),
    )
    return [batch["page_id"], batch["url"], *map(list, zip(*articles))]
