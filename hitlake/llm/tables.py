"""Helpers shared by the text operators."""

from __future__ import annotations

import functools
import gc
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hitlake.session import new_work_dir, shared_dir


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def settled(df: DataFrame) -> DataFrame:
    """df written to the session's checkpoint folder, which all executors
    share, so later steps neither recompute it nor depend on one executor."""
    shared_dir(df.sparkSession)
    out = df.checkpoint()
    del df
    release(out.sparkSession)
    return out


@contextmanager
def stored(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """df as Parquet in the shared folder while the block runs; for tables too
    large to leave to a checkpoint, which isn't compressed."""
    spark = df.sparkSession
    path = new_work_dir(spark, name)
    df.write.parquet(path)
    del df
    release(spark)
    yield spark.read.parquet(path)
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def release(spark: SparkSession) -> None:
    """Lets Spark delete the shuffle files of steps nothing refers to any
    more; otherwise they stay until the driver happens to collect garbage."""
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def on_columns(returns: str) -> Callable[[Callable[..., pd.Series | pd.DataFrame]], Callable[..., Column]]:
    """Makes a function of pandas series one of columns. The UDF is built when
    it is called, as its type can only be parsed beside a session."""

    def wrap(fn: Callable[..., pd.Series | pd.DataFrame]) -> Callable[..., Column]:
        @functools.wraps(fn)
        def call(*columns: Column | str) -> Column:
            return F.pandas_udf(fn, returns)(*columns)

        return call

    return wrap


def slices(batches: Iterable[pd.DataFrame], column: str, chars: int) -> Iterator[pd.DataFrame]:
    """Cuts batches into runs of whole rows whose text has about chars
    characters, which bounds the memory of array work on joined texts."""
    for batch in batches:
        if len(batch):
            part = (batch[column].str.len().fillna(0).cumsum() // chars).astype("int64")
            for _, rows in batch.groupby(part.to_numpy(), sort=False):
                yield rows
