"""Drop a site's boilerplate lines: menus, footers and notices repeated over its pages.

A line is boilerplate when the share of the host's pages that contain it exceeds a ratio.
The frequency is relative to the site, so a menu of a small site goes while a sentence that
many sites quote once stays. Sites rotate their footers, notices and advertisements, so each wording
reaches only a small share of the pages; the default ratio finds up to about a hundred in turn.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adledger.llm.common import cut_lineage

#: Elements that never show text, and comments.
UNSEEN = r"(?is)<(script|style|noscript|template)\b.*?</\1\s*>|<!--.*?-->"
#: Tags that end a line on a rendered page.
BREAKS = (
    r"(?i)</?(?:address|article|aside|blockquote|body|br|dd|div|dl|dt|figure|footer|form|h[1-6]|head"
    r"|header|hr|html|li|main|nav|ol|p|pre|section|table|td|th|title|tr|ul)\b[^>]*>"
)

#: Line hashes, of 8 bytes each, up to which the list of dropped lines is sent to all tasks.
#: A longer list is joined by host, where Spark splits the pages of a large site.
BROADCAST_LINES = 1_000_000


def html_lines(html: Column) -> Column:
    """The visible lines of a page, trimmed, in order, without empty ones."""
    text = F.regexp_replace(F.coalesce(html, F.lit("")), UNSEEN, "")
    text = F.regexp_replace(F.regexp_replace(text, BREAKS, "\n"), r"<[^>]*>", "")
    return F.filter(F.transform(F.split(text, r"[\r\n]+"), lambda line: F.trim(line)), lambda line: line != "")


def host_of(url: Column) -> Column:
    """Lower-case host of a URL without a leading ``www.``; empty when there is none."""
    host = F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[a-zA-Z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    return F.regexp_replace(host, r"^www\.", "")


def drop_boilerplate_lines(
    pages: DataFrame,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    max_ratio: float = 0.01,
    min_pages: int = 3,
) -> DataFrame:
    """One row per page: its host, line counts and the text that stays.

    A line goes from a page when more than ``max_ratio`` of the host's pages, and at least
    ``min_pages`` of them, contain it; a repeat within one page counts once. Rows with a null
    or unreadable URL form one host named by the empty text. A null page has no lines and an
    empty text. Repeated rows are separate pages.
    """
    rows = cut_lineage(
        pages.select(
            F.col(id_col).alias("page_id"),
            host_of(F.col(url_col)).alias("host"),
            html_lines(F.col(html_col)).alias("lines"),
        )
    )
    totals = rows.groupBy("host").agg(F.count("*").alias("n_pages"))
    seen = F.explode(F.array_distinct(F.transform("lines", lambda line: F.xxhash64(line))))
    holding = rows.select("host", seen.alias("line")).groupBy("host", "line").agg(F.count("*").alias("n"))
    # A host has at most (lines per page / max_ratio) such lines, so its array stays short.
    boilerplate = cut_lineage(
        holding.where(F.col("n") >= min_pages)
        .join(totals, "host")
        .where(F.col("n") > F.col("n_pages") * max_ratio)
        .groupBy("host")
        .agg(F.collect_list("line").alias("dropped"))
    )
    if (boilerplate.agg(F.sum(F.size("dropped"))).first()[0] or 0) <= BROADCAST_LINES:
        boilerplate = F.broadcast(boilerplate)
    kept = F.when(F.col("dropped").isNull(), F.col("lines")).otherwise(
        F.filter("lines", lambda line: ~F.array_contains("dropped", F.xxhash64(line)))
    )
    return (
        rows.join(boilerplate, "host", "left")
        .withColumn("kept", kept)
        .select(
            "page_id",
            "host",
            F.size("lines").cast("long").alias("n_lines"),
            (F.size("lines") - F.size("kept")).cast("long").alias("n_dropped"),
            F.concat_ws("\n", "kept").alias("text"),
        )
    )
