"""Buckets of keys that share one state in a streaming query.

Handing a group over to Python costs milliseconds, however few rows it has, so
a state for each url or title makes a stream as slow as it has different ones.
A bucket holds the states of many keys. There are `BUCKETS` at most, and each
is handed over once in a micro-batch.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Part of every checkpoint: with another number, a restarted stream would not find its state.
BUCKETS = 4096


def bucket(key: str) -> Column:
    """The bucket of a key column, spread evenly by its hash."""
    return F.pmod(F.xxhash64(key), F.lit(BUCKETS))
