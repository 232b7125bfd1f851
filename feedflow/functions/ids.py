"""Row ids for stored articles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def url_hash_id(url: Column) -> Column:
    """Lower-case hex MD5 of the UTF-8 url ('' when null).

    A resent article gets the same id, so a resend overwrites instead of
    piling up; only rows without a url can still collide.
    """
    return F.md5(F.coalesce(url, F.lit("")).cast("binary"))


def random_uuid_id() -> Column:
    """A fresh random version-4 UUID as lower-case text."""
    return F.expr("uuid()")
