"""Tables that a stream writes one folder at a time, `<root>/<name>/epoch=<E>`.

Spark repeats a micro-batch whose end it has not recorded, with the same rows
and the same epoch number. A repeated epoch overwrites its folder, so each
record is kept once, wherever the run before was stopped.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def write_epoch(rows: DataFrame, root: str, name: str, epoch: int) -> None:
    rows.write.mode("overwrite").parquet(os.path.join(root, name, f"epoch={epoch}"))


def read_epochs(spark: SparkSession, root: str, name: str, schema: T.StructType) -> DataFrame:
    """All rows of a table with their `epoch`; a table that no epoch has written yet is empty."""
    whole = T.StructType([*schema.fields, T.StructField("epoch", T.LongType())])
    try:
        return spark.read.schema(whole).parquet(os.path.join(root, name))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], whole)
