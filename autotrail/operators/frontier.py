"""The URL of every search-result page a collection run fetches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def page_frontier(feeds: DataFrame) -> DataFrame:
    """Each feed times its inclusive page range.

    A feed URL that already has a query string gets ``&page=N``, others
    ``?page=N``. The range is generated per feed row, so no cross join is needed.
    A range whose first page lies after its last has no pages.
    """
    pages = feeds.where("first_page <= last_page").select("feed_pos", "feed_url",
                         F.explode(F.sequence("first_page", "last_page")).alias("page_num"))
    sep = F.when(F.col("feed_url").contains("?"), F.lit("&page=")).otherwise(F.lit("?page="))
    return pages.select(
        F.col("feed_pos").cast("int").alias("feed_pos"),
        F.col("page_num").cast("int").alias("page_num"),
        F.concat(F.col("feed_url"), sep, F.col("page_num").cast("string")).alias("url"))
