"""Text files as ``(file_name, byte_offset, value)`` lines.

Spark's text source gives lines but not their byte position. Every file split
is read in order by one task, so the offset of a line is

    (bytes of all earlier splits of its file) + (bytes of earlier lines of its split)

where each line counts its UTF-8 length plus one for the ``\\n``. The second
term is a running sum inside each scan partition (``mapInArrow``, no
shuffle); the first comes from a small per-split table of sizes, one row per
file split, summed per file with a window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_LOCAL_SCHEMA = "file_path string, block_start bigint, local_offset bigint, value string"


def offset_counter():
    """A ``mapInArrow`` function numbering lines inside their file split.

    It is built by a factory so that Spark ships the function itself to the
    Python workers rather than a reference to this module.
    """

    def running_offsets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = None
        carried = 0
        for batch in batches:
            n = batch.num_rows
            if n == 0:
                continue
            paths = batch.column("file_path").to_numpy(zero_copy_only=False)
            starts = batch.column("block_start").to_numpy(zero_copy_only=False)
            sizes = pc.binary_length(pc.cast(batch.column("value"), pa.binary())).to_numpy(
                zero_copy_only=False).astype(np.int64) + 1
            # a new split begins where the (file, split start) pair changes
            new = np.empty(n, dtype=bool)
            new[0] = key != (paths[0], starts[0])
            new[1:] = (paths[1:] != paths[:-1]) | (starts[1:] != starts[:-1])
            before = np.cumsum(sizes) - sizes
            first = np.maximum.accumulate(np.where(new, np.arange(n), 0))
            local = before - before[first] + np.where((first == 0) & ~new[0], carried, 0)
            key = (paths[-1], starts[-1])
            carried = int(local[-1] + sizes[-1])
            yield pa.RecordBatch.from_arrays(
                [batch.column("file_path"), batch.column("block_start"), pa.array(local, pa.int64()),
                 batch.column("value")],
                names=["file_path", "block_start", "local_offset", "value"])

    return running_offsets


def root_path(spark: SparkSession, folder: str) -> str:
    """The path part of the qualified folder URI, as it appears inside file paths below it."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(path).toUri().getRawPath().rstrip("/") + "/"


def lines_with_offsets(scan: DataFrame, root: str) -> DataFrame:
    """Number the lines of a text scan that still carries its file path and split start."""
    local = scan.mapInArrow(offset_counter(), _LOCAL_SCHEMA)
    split_sizes = scan.groupBy("file_path", "block_start").agg(
        F.sum(F.octet_length("value") + 1).alias("_size"))
    prefix = split_sizes.select(
        "file_path", "block_start",
        (F.sum("_size").over(Window.partitionBy("file_path").orderBy("block_start")) - F.col("_size"))
        .alias("_before"))
    # paths come percent-encoded, but with a plain plus sign
    name = F.url_decode(F.replace(F.substring_index("file_path", root, -1), F.lit("+"), F.lit("%2B")))
    return (local.join(prefix, ["file_path", "block_start"])
            .select(name.alias("file_name"),
                    (F.col("_before") + F.col("local_offset")).alias("byte_offset"),
                    "value"))


def text_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of every file below ``folder`` with its file path and split start."""
    return (spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n").text(folder)
            .select(F.col("_metadata.file_path").alias("file_path"),
                    F.col("_metadata.file_block_start").alias("block_start"), "value"))


def read_text_lines(spark: SparkSession, folder: str) -> DataFrame:
    """``(file_name, byte_offset, value)`` for every line of every file below ``folder``.

    ``file_name`` is the path relative to ``folder``; lines end at ``\\n``.
    """
    return lines_with_offsets(text_scan(spark, folder), root_path(spark, folder))
