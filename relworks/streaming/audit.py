"""The audit log kept continuously as users, channels and videos arrive as streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relworks.plans.audit import AUDITED, log_rows
from relworks.session import run_dir
from relworks.streaming.common import run_available, stream_table


def audit_log_stream(spark: SparkSession, base: str, out_dir: str | None = None,
        max_files_per_trigger: int | None = None) -> DataFrame:
    """Append one log row per arriving row to a date-partitioned zstd Parquet file sink.

    The sink commits files per micro-batch through its metadata log and the checkpoint
    records progress, so a restart neither loses nor repeats rows. ``added_at`` is the
    micro-batch's processing time. Returns the log as read back from the sink.
    """
    out_dir = out_dir or run_dir(spark, "audit_log_stream")
    streams = {name: stream_table(spark, base, name, max_files_per_trigger) for name in AUDITED}
    rows = log_rows(streams, F.localtimestamp()).withColumn("added_date", F.to_date("added_at"))
    writer = (rows.writeStream.format("parquet").option("path", f"{out_dir}/logs")
                  .option("compression", "zstd").partitionBy("added_date").outputMode("append"))
    run_available(writer, f"{out_dir}/_checkpoint")
    return spark.read.parquet(f"{out_dir}/logs").select("added_at", "tablename", "row_id", "name_field")
