"""Main text of web pages, by the container that the pages of a host agree on.

Every page scores its own containers and votes for the best one, named by its
generalised path of tags and classes.  The votes are counted per host in
Spark.  Each page is then read again with the paths its host elected, so that
a page whose longest text is a list of offers still gives its article.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from loanlens.llm.page_blocks import PageBlocks
from loanlens.llm.storage import stored
from loanlens.llm.texts import map_tuples

#: A path is elected with this share of its host's votes, so a host has eight at most.
ELECTED_SHARE = 1 / 8
#: What a character counts in a container one level further out.
OUTWARD = 0.5
#: Characters in links count against a container.
LINK_COST = 3
#: A heading just outside the best container is taken in with at most this share of other text.
BESIDE_HEADING = 0.1


def best_container(page: PageBlocks) -> int | None:
    """The container with the most text close to it; of equals the outer one.

    The container around it is taken instead if that adds a heading and hardly
    anything else.  None if the page has no text outside links.
    """
    count = len(page.paths)
    whole, headings = [0] * count, [0] * count
    for container, text, linked, heading in page.blocks:
        if heading:
            headings[container] += 1
        else:
            whole[container] += max(0, len(text) - LINK_COST * linked)
    near = [float(text) for text in whole]
    for container in range(count - 1, 0, -1):
        parent = page.parents[container]
        near[parent] += OUTWARD * near[container]
        whole[parent] += whole[container]
        headings[parent] += headings[container]
    best = max(range(count), key=lambda c: (near[c], -c))
    if not near[best]:
        return None
    outer = page.parents[best]
    while outer > 0 and headings[outer] > headings[best] and whole[outer] <= (1 + BESIDE_HEADING) * whole[best]:
        best, outer = outer, page.parents[outer]
    return best


def text_under(page: PageBlocks, chosen: set[int]) -> str:
    """All blocks inside the ``chosen`` containers, in page order, joined by one space."""
    inside = [False] * len(page.paths)
    for container, parent in enumerate(page.parents):
        inside[container] = container in chosen or parent >= 0 and inside[parent]
    return " ".join(text for container, text, _, _ in page.blocks if inside[container])


def main_text(html: str, elected: list[str]) -> str:
    """The text of the first ``elected`` path that has any on this page, or of the page's own best container."""
    page = PageBlocks(html)
    for path in elected:
        text = text_under(page, {c for c, own in enumerate(page.paths) if own == path})
        if text:
            return text
    best = best_container(page)
    return text_under(page, {0 if best is None else best})


def elect_paths(pages: DataFrame) -> DataFrame:
    """``host`` and its elected ``paths``, the one with the most votes first.

    ``pages`` holds ``host`` and ``html``.
    """
    def votes_of(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for host, html in zip(batch.column("host").to_pylist(), batch.column("html")):
                page = PageBlocks(html.as_py())
                best = best_container(page)
                if best is not None:
                    yield host, page.paths[best]

    cast = map_tuples(pages.where("host is not null and html is not null").select("host", "html"),
                      StructType([StructField("host", StringType()), StructField("path", StringType())]), votes_of)
    votes = stored(cast.groupBy("host", "path").agg(F.count("*").alias("votes")), "page_votes")
    totals = votes.groupBy("host").agg(F.sum("votes").alias("total"))
    ranked = F.array_sort(F.collect_list(F.struct((-F.col("votes")).alias("order"), "path")))
    return (votes.join(totals, "host").where(F.col("votes") >= ELECTED_SHARE * F.col("total"))
            .groupBy("host").agg(ranked["path"].alias("paths")))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and ``text`` of every row of ``pages``; other columns are left out.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts and
    reader comments are dropped.  White space within a block becomes one space
    and blocks are joined by one space.  A null or empty page has an empty
    text.  Pages without a host in ``url`` are read on their own.  Repeated
    rows give repeated results.
    """
    host = F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    located = pages.select("page_id", "url", F.col("html").cast("string").alias("html"),
                           F.when(host != "", host).alias("host"))
    elected = stored(elect_paths(located), "page_paths")

    def texts_of(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for page_id, url, html, paths in zip(batch.column("page_id").to_pylist(), batch.column("url").to_pylist(),
                                                 batch.column("html"), batch.column("paths").to_pylist()):
                yield page_id, url, main_text(html.as_py() or "", paths or [])

    read = located.join(elected, "host", "left").select("page_id", "url", "html", "paths")
    schema = StructType([*pages.select("page_id", "url").schema.fields, StructField("text", StringType())])
    return map_tuples(read, schema, texts_of)
