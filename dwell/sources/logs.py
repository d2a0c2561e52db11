"""Read a folder of log files as text, one record per line.

Each record keeps its exact text (only ``\\n`` ends a line, so a trailing
carriage return stays part of the value), the file's path relative to the
folder, and its 1-based line number within the file.

Batch reads keep Spark's normal file splitting, so a large file is read by
many tasks in parallel.  Line numbers are then recovered without sorting a
file in one task: each split's rows carry consecutive row ids, so a line's
number is its offset within the split plus the line count of the file's
earlier splits, taken from a small per-split table.

Micro-batches of :func:`stream_log_splits` are numbered in the same way.  A
stream that numbers lines before any micro-batch exists, as stateful streaming
aggregation needs, takes each new file whole instead (files arrive complete
and are bounded by the collectors' rotation) and numbers lines by position.
Spark's file source tracks which files were processed in the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def _relative_name(spark: SparkSession, path_col: Column, root: str) -> Column:
    """A file's path below ``root``, or its own name if ``root`` is that file or a pattern.

    The file system itself qualifies ``root``, so relative paths, ``./``, doubled
    slashes and paths without their host compare with the full URIs of the files.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    store = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    folder = store.makeQualified(path).toUri().getPath().rstrip("/") + "/"
    # The path column holds an encoded URI; only its path is compared.
    full = F.regexp_replace(F.url_decode(F.replace(path_col, F.lit("+"), F.lit("%2B"))), r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "")
    return F.when(full.startswith(folder), F.substring(full, len(folder) + 1, 1 << 30)).otherwise(F.substring_index(full, "/", -1))


def scan_log_folder(spark: SparkSession, root: str) -> DataFrame:
    """All lines of all files under ``root``, with what :func:`number_lines` needs to number them."""
    lines = spark.read.option("recursiveFileLookup", "true").text(root, wholetext=False, lineSep="\n")
    return with_places(lines.select("value", *_split_of_row()))


def _split_of_row() -> list[Column]:
    return [F.col("_metadata.file_path").alias("_path"), F.col("_metadata.file_block_start").alias("_block")]


def with_places(lines: DataFrame) -> DataFrame:
    """Lines as a scan gives them (``value, _path, _block``), with consecutive row ids."""
    return lines.withColumn("_row", F.monotonically_increasing_id())


def number_lines(rows: DataFrame, root: str) -> DataFrame:
    """``file_name`` and ``line_no`` in place of the columns that :func:`scan_log_folder` added.

    The rows may have been decoded, filtered of their text and stored before, so
    that the join, which may move every row, moves no raw text; but all rows of
    the scan must be there, as they are counted.
    """
    blocks = rows.groupBy("_path", "_block").agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first_row"))
    earlier = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    others = [c for c in rows.columns if c not in ("_path", "_block", "_row")]
    return rows.join(blocks, ["_path", "_block"]).select(
        _relative_name(rows.sparkSession, F.col("_path"), root).alias("file_name"),
        (F.col("_before") + F.col("_row") - F.col("_first_row") + 1).cast("int").alias("line_no"),
        *others,
    )


def read_log_folder(spark: SparkSession, root: str) -> DataFrame:
    """All lines of all files under ``root``: file_name, line_no, value."""
    return number_lines(scan_log_folder(spark, root), root)


def with_arrival_order(lines: DataFrame, arrival_index: str | None) -> DataFrame:
    """Numbered lines with ``line_id``: from an index (file_name, line_no, line_id), or else name and number."""
    if arrival_index is None:
        return lines.withColumn("line_id", F.struct("file_name", "line_no"))
    index = lines.sparkSession.read.parquet(arrival_index).select("file_name", "line_no", "line_id")
    return lines.join(index, ["file_name", "line_no"], "left")


def split_file_lines(files: DataFrame, root: str) -> DataFrame:
    """Whole files (``value``, ``_path``) to one row per line with its number."""
    text = F.col("value")
    parts = F.split(text, "\n", -1)
    # A final newline ends the last line; it does not start an empty one.
    parts = F.when(text.endswith("\n"), F.slice(parts, 1, F.size(parts) - 1)).otherwise(parts)
    return files.select(
        _relative_name(files.sparkSession, F.col("_path"), root).alias("file_name"),
        F.posexplode(parts).alias("_pos", "value"),
    ).select("file_name", (F.col("_pos") + 1).cast("int").alias("line_no"), "value")


def read_log_folder_whole_files(spark: SparkSession, root: str) -> DataFrame:
    """Batch read that takes each file whole (same result as :func:`read_log_folder`)."""
    files = (
        spark.read.option("recursiveFileLookup", "true")
        .text(root, wholetext=True)
        .select("value", F.col("_metadata.file_path").alias("_path"))
    )
    return split_file_lines(files, root)


def stream_log_folder(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """New files under ``root`` as a stream of lines: file_name, line_no, value."""
    reader = (
        spark.readStream.format("text")
        .option("wholetext", "true")
        .option("recursiveFileLookup", "true")
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    files = reader.load(root).select("value", F.col("_metadata.file_path").alias("_path"))
    return split_file_lines(files, root)


def stream_log_splits(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """New files under ``root`` as a stream of lines read by file split: value, _path, _block.

    Inside a micro-batch, :func:`with_places` and :func:`number_lines` number them.
    """
    reader = spark.readStream.format("text").option("lineSep", "\n").option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(root).select("value", *_split_of_row())
