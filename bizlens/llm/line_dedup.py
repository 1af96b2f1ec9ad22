"""Removal of boilerplate lines by how common they are within their site.

For each site, the share of its pages that hold a line decides: menus, notices and
footers recur on many of a site's pages, often on those of one section only; prose does not.
A line of a few words may recur in prose, too, so it has to recur at the same place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bizlens.session import write_result


#: Lines of fewer words count as short.
SHORT_WORDS = 4


def _keyed_lines(text: Column) -> Column:
    """The lines of a page, each with a hash; blank lines have none.

    Lines are equal up to surrounding white space; short ones only at the same distance from
    the nearer end of the page.
    """
    lines = F.split(F.coalesce(text, F.lit("")), "\n")
    n = F.size(lines)
    placed = F.arrays_zip(
        lines.alias("line"), F.sequence(F.lit(0), n - 1).alias("before"), F.sequence(n, F.lit(1), F.lit(-1)).alias("left"))

    def keyed(x: Column) -> Column:
        bare = F.btrim(x["line"], F.lit(" \t\r\f\v"))
        place = F.when(x["before"] < x["left"], x["before"]).otherwise(-x["left"])
        key = F.xxhash64(bare, F.when(F.substring_index(bare, " ", SHORT_WORDS - 1) == bare, place))
        return F.struct(x["line"].alias("line"), F.when(bare != "", key).alias("key"))

    return F.transform(placed, keyed)


def boilerplate_lines(pages: DataFrame, site_column: str, text_column: str,
                      max_ratio: float, min_pages: int) -> DataFrame:
    """The lines that too many pages of a site share: site, line_key, pages, ratio.

    Copies of one page count once, so a page is not taken for boilerplate because it
    was stored often.  A line needs at least ``min_pages`` pages.
    """
    page = pages.select(
        F.col(site_column).alias("site"), F.xxhash64(text_column).alias("page"),
        F.col(text_column).alias("text"),
    ).where("site IS NOT NULL AND text IS NOT NULL")
    totals = page.select("site", "page").distinct().groupBy("site").agg(
        F.count("*").alias("site_pages"))
    held = (
        page.select("site", "page", F.explode_outer(F.array_distinct(_keyed_lines(F.col("text"))["key"])).alias("line_key"))
        .where("line_key IS NOT NULL")
        .distinct()
        .groupBy("site", "line_key").agg(F.count("*").alias("pages"))
        .where(F.col("pages") >= min_pages)
    )
    return held.join(totals, "site").select(
        "site", "line_key", "pages", (F.col("pages") / F.col("site_pages")).alias("ratio")
    ).where(F.col("ratio") > max_ratio)


def clean_pages(pages: DataFrame, site_column: str = "source", text_column: str = "text",
                max_ratio: float = 0.01, min_pages: int = 5) -> DataFrame:
    """Every page without the lines found on over ``max_ratio`` of its site's pages.

    Returns ``page``, a struct of the page's columns with the text replaced, so that no name
    can clash, ``n_lines`` and ``n_dropped``.  Blank lines stay.  Pages with a null
    site or text are returned unchanged, repeated rows stay repeated, and a page of
    nothing but boilerplate keeps an empty text.

    The list of dropped lines is written first.  It holds at most
    1 / ``max_ratio`` times a site's mean line count per site, so its known size lets
    Spark choose between sending it to all tasks and a shuffled join.
    """
    found = boilerplate_lines(pages, site_column, text_column, max_ratio, min_pages)
    dropped = write_result(
        found.groupBy("site").agg(F.collect_set("line_key").alias("keys")), "line_dedup", "dropped")
    rows = pages.select(
        F.col(site_column).alias("site"), F.col(text_column).alias("text"),
        F.struct(*[pages[f"`{c}`"] for c in pages.columns]).alias("page"))
    joined = rows.join(dropped, "site", "left")
    lines = joined.select("page", "text", "keys", _keyed_lines(F.col("text")).alias("lines"))
    kept = F.filter("lines", lambda x: x["key"].isNull() | ~F.array_contains("keys", x["key"]))["line"]
    cleaned = lines.select(
        "page", "text", F.when(F.col("text").isNotNull(), F.size("lines")).otherwise(0).alias("n_lines"),
        F.when(F.col("text").isNotNull() & F.col("keys").isNotNull(), kept).alias("kept"))
    text = F.when(F.col("kept").isNotNull(), F.array_join("kept", "\n")).otherwise(F.col("text"))
    return cleaned.select(
        F.struct(*[(text if c == text_column else F.col(f"page.`{c}`")).alias(c) for c in pages.columns]).alias("page"),
        "n_lines", F.when(F.col("kept").isNotNull(), F.col("n_lines") - F.size("kept")).otherwise(0).alias("n_dropped"))


def drop_boilerplate_lines(pages: DataFrame, **options) -> DataFrame:
    """The pages as ``clean_pages`` leaves them, with their own columns only."""
    return clean_pages(pages, **options).select("page.*")
