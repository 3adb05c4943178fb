"""Continuous import of upload files with Structured Streaming.

Each micro-batch appends its raw lines to a log under the job folder (one
folder per micro-batch, replaced if the batch is replayed); the stream's
checkpoint sees to it that no delivered file is read twice. A large upload file
may be spread over several deliveries, in any order, so lines are parsed only
once all of them are there: the quarantine, the summary and the merged
wine, user and rating tables come from the whole log by the batch import, and
so come out the same.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellarlens import session
from cellarlens.plans import imports as IM
from cellarlens.sources.tables import UPLOAD_LINES, Tables
from cellarlens.streaming import sources as SS


def imported_lines(spark: SparkSession, base: str) -> DataFrame:
    """Every line delivered so far; lines delivered again count once."""
    return SS.read_log(spark, f"{base}/lines", UPLOAD_LINES).dropDuplicates(["file_name", "line_no"])


def stream_import_uploads(spark: SparkSession, data_dir: str, path: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Import upload files as they arrive; afterwards write the merged
    tables and the quarantine, and return the per-file summary."""
    base = path or session.output_path(spark, "stream_import_uploads")
    lines = SS.stream_table(spark, data_dir, "upload_lines", max_files_per_trigger)
    query = (lines.writeStream.foreachBatch(lambda df, batch_id: SS.write_batch(df, f"{base}/lines", batch_id))
             .option("checkpointLocation", f"{base}/_checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    t = Tables(spark, data_dir)
    result = IM.import_delivery(imported_lines(spark, base), t.wines, t.wine_users, t.wine_ratings, f"{base}/tables")
    return IM.write_import(spark, result, f"{base}/tables")
