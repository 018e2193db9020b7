"""Settings that the corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.session import ship_package, work_dir

#: Documents can be long, so that few rows already fill a batch.
BATCH_ROWS, BATCH_BYTES = 1000, 16 << 20


def prepare(spark: SparkSession) -> None:
    """Keep Arrow batches small and make the package importable by Python workers."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    ship_package(spark)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written below the session's shared checkpoint folder and read back.

    What follows then starts from files that outlive any executor, and isn't computed twice.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: What operators need of documents.
USED = ("doc_id", "text")


def set_aside(docs: DataFrame) -> DataFrame:
    """``docs`` with all columns but ``USED`` in one column, ``rest``, so that no added name can clash with theirs."""
    return docs.select(*USED, F.struct(F.lit(0), *[F.col(f"`{c}`") for c in docs.columns if c not in USED]).alias("rest"))


def brought_back(columns: list[str]) -> list[Column]:
    """The ``columns`` that documents had before ``set_aside``, in their order."""
    return [F.col(c) if c in USED else F.col("rest").getField(c).alias(c) for c in columns]


def text_bytes(docs: DataFrame) -> int:
    """UTF-8 bytes of all texts, from which jobs derive how many groups they deal their work into."""
    return docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
