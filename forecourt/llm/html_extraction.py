"""Extract the main text of HTML pages using per-host consensus.

Scoring a single page is unreliable, for example when its comments are longer than its article.
Pages on the same host share a template, so each page votes for the path to its best container, the
votes are aggregated per host, and a second pass extracts text using the selected paths. If there
are too many hosts to broadcast, the largest are still broadcast and only the pages of the remaining
hosts are shuffled.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    greatest,
    lit,
    lower,
    nullif,
    regexp_extract,
    sort_array,
    struct,
)

from forecourt.llm.batches import with_arrow_columns
from forecourt.llm.columns import pack_rows, text_or_empty, unpack_rows
from forecourt.llm.html_containers import ScoredPage
from forecourt.operators.skew import join_long_tail, join_lookup
from forecourt.scratch import materialize

_HOST_PATTERN = (
    r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:]+)"
)


def extract_host(url: Column) -> Column:
    """Return the lowercased host of a URL, or null if it has none."""
    return nullif(lower(regexp_extract(url, _HOST_PATTERN, 1)), lit(""))


def _pack(pages: DataFrame, url_column: str, html_column: str) -> DataFrame:
    return pack_rows(
        pages,
        host=extract_host(text_or_empty(url_column)),
        html=text_or_empty(html_column),
    )


def _find_best_paths(sources: pa.Array) -> list[list]:
    return [[ScoredPage(source).best_path() for source in sources.to_pylist()]]


def _extract_batch(sources: pa.Array, paths: pa.Array) -> list[tuple]:
    pages = zip(sources.to_pylist(), paths.to_pylist())
    return list(
        zip(
            *(
                ScoredPage(source).extract(host_paths or ())
                for source, host_paths in pages
            )
        )
    )


def select_host_paths(
    pages: DataFrame,
    min_votes: int = 3,
    min_share: float = 0.1,
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Return the qualifying `paths` per `host`, ordered by descending votes, then by path.

    A path needs at least `min_votes` and `min_share` of its host's votes, so a host can have several
    templates, up to 1 / `min_share`. Hosts with no qualifying path are omitted. Pages without a host
    or prose do not vote; duplicate pages each vote. Votes are pre-aggregated before the shuffle.
    """
    packed_df = _pack(pages, url_column, html_column)
    page_paths = (
        with_arrow_columns(packed_df, _find_best_paths, ["html"], "path string")
        .select("host", "path")
        .dropna()
    )
    votes = materialize(
        page_paths.groupBy("host", "path").agg(count("*").alias("votes")), "votes"
    )
    host_totals = votes.groupBy("host").agg(F.sum("votes").alias("total"))
    meets_threshold = col("votes") >= greatest(lit(min_votes), min_share * col("total"))
    ranked_paths = sort_array(collect_list(struct(-col("votes"), "path")))
    selected_paths = join_lookup(votes, host_totals, ["host"], "inner").filter(
        meets_threshold
    )
    return selected_paths.groupBy("host").agg(ranked_paths["path"].alias("paths"))


def extract_main_text(
    pages: DataFrame,
    paths: DataFrame | None = None,
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Add each page's main `text` and the `consensus_path` used to extract it.

    `paths` defaults to `select_host_paths` of these pages, but can come from an earlier crawl. A
    page that matches no path falls back to its own best container and gets a null path. Blocks are
    separated by a blank line. Null or empty HTML, and HTML without prose, yield an empty string.
    Each input row produces one output row, including duplicates and rows without a URL, and an
    empty input yields an empty result. Pages are parsed in full, regardless of length or depth.
    Score ties go to the later container. Input columns with the same name as an output are
    replaced, and all others are preserved.
    """
    if paths is None:
        paths = select_host_paths(pages, url_column=url_column, html_column=html_column)
    pages_with_paths = join_long_tail(
        _pack(pages, url_column, html_column), paths, ["host"]
    )
    extracted_df = with_arrow_columns(
        pages_with_paths,
        _extract_batch,
        ["html", "paths"],
        "text string, consensus_path string",
    )
    return unpack_rows(extracted_df, "text", "consensus_path")
