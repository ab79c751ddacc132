"""Build investment edges continuously as investment dump files arrive.

Two streams read the same files: one writes the edges of good lines, the other
the bad lines with their reason.  Both use Spark's file sink, which records
each committed batch in the sink's own log; readers of the sink folder see only
committed batches, and a restart from the checkpoint neither loses nor repeats
a line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from holdnet.plans.registry import investment_edges
from holdnet.session import durable_root
from holdnet.sources.registry import investments, split_investment_lines
from holdnet.sources.storage import delivery_key, stream_source
from holdnet.sources.tables import table_path

DUMP_SCHEMA = "value string"


def start_investment_feed(
    spark: SparkSession,
    source_path: str,
    edges_path: str,
    quarantine_path: str,
    checkpoint_root: str,
    files_per_batch: int = 1,
    available_now: bool = True,
    file_glob: str = "*.parquet",
) -> list[StreamingQuery]:
    lines = (
        spark.readStream.schema(DUMP_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("pathGlobFilter", file_glob)
        .parquet(source_path)
    )
    split = split_investment_lines(lines)
    outputs = [
        (investment_edges(investments(split.good)), edges_path, "edges"),
        (split.bad, quarantine_path, "quarantine"),
    ]
    queries = []
    for df, path, name in outputs:
        writer = df.writeStream.format("parquet").option("checkpointLocation", f"{checkpoint_root}/{name}")
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
        queries.append(writer.start(path))
    return queries


def stream_investment_edges(
    spark: SparkSession, source_dir: str, work_dir: str, file_glob: str = "*.parquet"
) -> DataFrame:
    """Process every dump file available in ``source_dir``; return the committed edges."""
    for q in start_investment_feed(
        spark,
        source_dir,
        f"{work_dir}/edges",
        f"{work_dir}/quarantine",
        f"{work_dir}/checkpoint",
        file_glob=file_glob,
    ):
        q.awaitTermination()
    return spark.read.parquet(f"{work_dir}/edges")


def stream_investment_edges_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """All edges so far.  Progress is kept, so a later call only takes what has arrived since."""
    key = delivery_key(spark, table_path(data_dir, "investment_dump"))
    folder, files = stream_source(spark, table_path(data_dir, "investment_dump"))
    return stream_investment_edges(spark, folder, f"{durable_root(spark)}/holdnet/investment-feed/{key}", file_glob=files)
