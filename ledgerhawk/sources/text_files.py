"""Read a directory of text files with line numbers, without forcing each file into a single task."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    row_number,
)

from ledgerhawk.functions.numbers import zero_if_null
from ledgerhawk.location import Location
from ledgerhawk.plans.materialize import pin, stage
from ledgerhawk.sources.output import JobOutput


def read_numbered_lines(input_dir: Location, pattern: str = "*") -> DataFrame:
    """Read the matching files into ``file_path``, ``line_no`` (1-based) and ``line_text`` columns.

    Spark splits large files into blocks and reads them in parallel. Lines are numbered within each
    block, then offset using a running total of the line counts, which needs only one row per block.
    """
    block_keys = ["file_path", "block_start"]
    raw_df = input_dir.spark.read.text(
        str(input_dir.require("input folder")), pathGlobFilter=pattern
    )
    lines = stage(
        raw_df.select(
            col("_metadata.file_path").alias("file_path"),
            col("_metadata.file_block_start").alias("block_start"),
            monotonically_increasing_id().alias("serial"),
            col("value").alias("line_text"),
        )
    )
    cumulative_lines = F.sum("n_lines").over(
        Window.partitionBy("file_path").orderBy("block_start")
    )
    block_offsets = (
        lines.groupBy(*block_keys)
        .agg(count("*").alias("n_lines"), F.max("serial").alias("last_serial"))
        .select(*block_keys, (cumulative_lines - col("last_serial")).alias("shift"))
    )
    line_no = (col("serial") + col("shift")).alias("line_no")
    return lines.join(pin(block_offsets), block_keys).select(
        "file_path", line_no, "line_text"
    )


def with_file_ids(
    lines: DataFrame, output: JobOutput, registry_table: str = "files"
) -> DataFrame:
    """Replace ``file_path`` with a ``file_id`` that is stable across runs.

    IDs are persisted in ``registry_table``. New files get the next sequential IDs in path order.
    """
    paths = lines.select("file_path").distinct()
    max_id = 0
    if (output / registry_table).exists():
        existing = output.read(
            registry_table, like=paths.withColumn("file_id", lit(0).cast("bigint"))
        )
        paths = paths.join(existing, "file_path", "left_anti")
        (max_id,) = existing.agg(zero_if_null(F.max("file_id"))).first()
    file_id = row_number().over(Window.orderBy("file_path")).cast("bigint") + max_id
    files = output.append_new(
        registry_table, paths.withColumn("file_id", file_id), ["file_path"]
    )
    return lines.join(pin(files), "file_path").select("file_id", "line_no", "line_text")
