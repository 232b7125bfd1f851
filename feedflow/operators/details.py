"""Author, picture and text excerpt of stored articles, which messages do not carry."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Columns added to the store, and the fields of an API article that they hold.
DETAILS = {"author": "author", "image_url": "urlToImage", "content": "content"}


def with_details(store: DataFrame, messages: DataFrame) -> DataFrame:
    """Every stored article with the details of the last fetched message that has exactly its url.

    `messages` carry the fields of DETAILS. Details may be null in that message;
    an earlier one never fills them. Articles without a url get none. Messages
    are reduced to one per url before they meet the store, so a url that many
    rows share is only repeated on the store's side, where the join can split it.
    """
    row = F.struct(*[F.col(field).alias(name) for name, field in DETAILS.items()], F.col("fetched_at").alias("details_at"))
    last = F.max_by(row, F.struct("fetched_at", "request_id", "position")).alias("details")
    of_url = messages.where("url != ''").groupBy("url").agg(last)
    return store.join(of_url, "url", "left").select(*store.columns, "details.*")
