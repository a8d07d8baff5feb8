"""Extract the main text of web pages using the most common content paths for each host.

Scoring a page in isolation is unreliable: a long teaser may outscore a short article. Since pages
on the same host share templates, each page votes for the path of its best-scoring container. Votes
are aggregated by host, and every page is then extracted using its host's top paths.
"""

import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    lit,
    lower,
    nullif,
    regexp_extract,
    row_number,
    sort_array,
    struct,
)

from coldcount.llm.html_page import Page
from coldcount.llm.texts import Texts, flat_map_texts, map_texts
from coldcount.operators.lookups import join_lookup
from coldcount.scratch import checkpoint, materialize

_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#]*@)?(?:www\.)?([^/?#:\s]*)"


def _extract_host() -> Column:
    return nullif(regexp_extract(lower("url"), _HOST_PATTERN, 1), lit("")).alias("host")


def _vote_for_paths(pages: Texts, hosts: pa.Array) -> dict:
    return {
        "host": hosts,
        "path": [Page(html).best_path() for html in pages.strings.to_pylist()],
    }


def select_content_paths(
    pages: DataFrame, min_votes: int = 2, min_share: float = 0.2
) -> DataFrame:
    """Return the `paths` meeting both thresholds per `host`, by descending votes, then by name."""
    page_votes = flat_map_texts(
        pages.select(col("html").alias("text"), _extract_host()).dropna(subset="host"),
        _vote_for_paths,
        "host string, path string",
        "host",
    )
    vote_counts = materialize(
        page_votes.dropna().groupBy("host", "path").count(), "path-votes"
    )
    sort_key = struct((-col("count")).alias("fewer"), "path")
    rank = row_number().over(Window.partitionBy("host").orderBy(sort_key))
    top_paths = vote_counts.withColumn("place", rank).filter(
        col("place") <= math.ceil(1 / min_share)
    )
    host_totals = vote_counts.groupBy("host").agg(F.sum("count").alias("total"))
    return (
        top_paths.join(host_totals, "host")
        .filter(
            (col("count") >= min_votes) & (col("count") >= min_share * col("total"))
        )
        .groupBy("host")
        .agg(sort_array(collect_list(sort_key))["path"].alias("paths"))
    )


def _extract_batch(pages: Texts, content_paths: pa.Array) -> dict:
    texts, paths = [], []
    for html, preferred_paths in zip(
        pages.strings.to_pylist(), content_paths.to_pylist()
    ):
        page = Page(html)
        paths.append(page.choose_path(preferred_paths or ()))
        texts.append(page.text(paths[-1]))
    return {"text": texts, "path": paths}


def extract_main_text(
    pages: DataFrame, content_paths: DataFrame | None = None
) -> DataFrame:
    """Return `page_id`, `url`, the main `text` of `html` and its source `path` for each input row.

    Menus, headers, footers, sidebars, notices, ads, forms, scripts and comments are removed.
    Character references are decoded, and each block becomes one line with whitespace collapsed.
    A null page, or one without prose, yields empty text and a null path. A page with no host, or
    none of its host's paths, falls back to its best-scoring container. Duplicate rows each vote.
    `content_paths` can be precomputed by running `select_content_paths` on an earlier crawl.
    """
    content_paths = (
        select_content_paths(pages) if content_paths is None else content_paths
    )
    extracted = map_texts(
        _extract_batch, "text string, path string", "html", "paths"
    ).alias("found")
    pages_with_host = pages.select("page_id", "url", "html", _extract_host())
    pages_with_paths = join_lookup(
        pages_with_host, checkpoint(content_paths), ["host"], "left"
    )
    return pages_with_paths.select("page_id", "url", extracted).select(
        "page_id", "url", "found.*"
    )
