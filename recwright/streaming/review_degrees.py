"""Review counts per business kept current while reviews arrive.

The stream drops repeated copies of a review by review_id (the state store keeps
every id seen, so a copy arriving much later is still recognised), then counts
reviews and tracks the latest date per business.  Progress and state live in the
checkpoint folder, so a restarted query resumes where it stopped and nothing is
counted twice.  Each micro-batch writes the complete counts as a new version of
the output table; readers take the newest complete version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType


def business_degree_stream(reviews: DataFrame) -> DataFrame:
    """Streaming (business_id, reviews, last_date) over distinct review ids."""
    distinct = reviews.dropDuplicates(["review_id"])
    return (
        distinct.filter(F.col("business_id").isNotNull())
        .groupBy("business_id")
        .agg(F.count(F.lit(1)).alias("reviews"), F.max("date").alias("last_date"))
    )


def _writer(table_path: str):
    def write_version(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table_path}/version={batch_id:012d}")

    return write_version


def start(spark: SparkSession, source: str, schema: StructType, table_path: str, checkpoint: str,
          files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start the counting query over the parquet files in ``source``, a folder or path pattern."""
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    counts = business_degree_stream(reader.parquet(source))
    writer = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(_writer(table_path))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def latest_counts(spark: SparkSession, table_path: str) -> DataFrame:
    """The newest complete version of the counts table."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(table_path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    versions = []
    if fs.exists(jvm_path):
        for status in fs.listStatus(jvm_path):
            name = status.getPath().getName()
            if name.startswith("version=") and fs.exists(spark._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                versions.append(name)
    if not versions:
        return spark.createDataFrame([], "business_id string, reviews bigint, last_date timestamp_ntz")
    return spark.read.parquet(f"{table_path}/{max(versions)}")
