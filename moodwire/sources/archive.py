"""Read and write the archive: post JSON in text files, with one directory per batch.

A batch directory's name ends with the batch time in epoch milliseconds. This library writes
``<archive>/batch=<milliseconds>`` and reads any name with such a suffix. Filtering on
``batch_time`` prunes the other directories without opening their files.
"""

import math
import re
from codecs import BOM_UTF8

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodwire import settings, workspace
from moodwire.operators import history, joins, post_json
from moodwire.operators.parsing import OnMalformed
from moodwire.sources import folders, mounted

_OWN_LAYOUT = re.compile(r"(?P<root>[^*?\[{]+)/batch=(?P<batches>[^/]+)")
_BYTES_PER_TASK = 32 * 1024 * 1024
_TINY_FILE_BYTES = 1024 * 1024
# Maximum number of large files passed to Spark by path. Above this, Spark lists the archive itself.
_MAX_NAMED_FILES = 10_000
_WHOLE_FILE = "path string, modificationTime timestamp, length bigint, content binary"
_COMPRESSED = r"\.(?:bz2|deflate|gz|gzip|lz4|snappy|zst|zstd)\z"


def all_batches_glob(archive: str) -> str:
    """Return a glob matching every batch directory this library wrote to ``archive``."""
    return f"{archive}/batch=*"


class FileListing:
    """A listing of the files in directories matching ``pattern``, reused across a job's reads.

    In this library's layout, the batch is a partition column. When reading an entire mounted
    archive in that layout, executors list the files and the driver only handles directory names.
    """

    def __init__(self, spark: SparkSession, pattern: str) -> None:
        self._spark = spark
        self._cores = spark.sparkContext.defaultParallelism
        layout_match = _OWN_LAYOUT.fullmatch(pattern)
        is_full_archive = layout_match and layout_match["batches"] == "*"
        self._mount = (
            folders.mounted_at(spark, layout_match["root"]) if is_full_archive else None
        )
        if self._mount:
            self._paths = [pattern]
        elif is_full_archive and self._holds_only_batches(layout_match["root"]):
            # Spark lists a single directory several times faster than a glob with many matches.
            self._paths = [layout_match["root"]]
        else:
            self._paths = [pattern] if folders.matches_any(spark, pattern) else []
        if layout_match and self._paths:
            self._options = {"basePath": layout_match["root"]}
            self._partitions = ", batch bigint"
            millis = F.col("batch")
        else:
            self._options = {"recursiveFileLookup": "true"}
            self._partitions = ""
            millis = F.regexp_extract(_folder_name(), r"(\d+)\z", 1).try_cast("bigint")
        self._batch_time = F.timestamp_millis(millis).alias("batch_time")
        if self._mount:
            batch = F.substring_index("folder", "=", -1).cast("bigint")
            files = mounted.list_files(spark, self._mount, "batch=").withColumn(
                "batch", batch
            )
            self._files = files.select("*", self._batch_time)
        else:
            self._files = self._load(self._paths, "binaryFile", _WHOLE_FILE)

    def batches(self) -> DataFrame:
        """Return each non-empty batch's ``batch_time`` and ``folder`` without opening any files."""
        return (
            self._files.select("batch_time", "folder").coalesce(self._cores).distinct()
        )

    def lines(self, condition: Column | str = "true") -> DataFrame:
        """Read ``batch_time``, ``file_name`` and ``line`` from the batches matching ``condition``.

        Initializing Spark's text reader takes longer than reading a low-volume batch, so small
        files are read whole, many per task. Only large or compressed files use the text reader.
        """
        file_size = F.col("file_size")
        file_name = F.col("file_name")
        is_small = (file_size <= _TINY_FILE_BYTES) & ~file_name.rlike(_COMPRESSED)
        files = self._files.filter(condition)
        sizes = files.select(F.when(is_small, file_size).alias("size")).coalesce(
            self._cores
        )
        small_bytes, num_other_files = sizes.agg(
            F.sum("size"), F.count_if(F.isnull("size"))
        ).first()

        small_files = files.filter(is_small)
        num_partitions = self._cores * (
            1 + (small_bytes or 0) // (self._cores * _BYTES_PER_TASK)
        )
        if self._mount:
            small_files = small_files.repartition(num_partitions, "path").withColumn(
                "content", mounted.read_content("path")
            )
        else:
            small_files = small_files.coalesce(num_partitions)
        line = F.explode(_split_lines(F.col("content"))).alias("line")
        lines = small_files.select("batch_time", file_name, line)
        if num_other_files:
            paths = self._paths
            if self._mount and num_other_files <= _MAX_NAMED_FILES:
                paths = [
                    _to_escaped_glob(row.path)
                    for row in files.filter(~is_small).collect()
                ]
            text_df = (
                self._load(paths, "text", "value string")
                .filter(condition)
                .filter(~is_small)
            )
            lines = lines.union(text_df.select("batch_time", file_name, "value"))
        return lines

    def lines_in(self, batches: DataFrame) -> DataFrame:
        """Like :meth:`lines`, but read only directories whose ``batch_time`` is in ``batches``."""
        # The range filter prunes at planning time. Applying it to the requested batches as well
        # lets Spark prune dynamically within the range.
        in_range = history.TimeRange(batches, "batch_time").covers()
        requested_batches = batches.filter(in_range)
        return joins.lookup_join(
            self.lines(in_range), requested_batches, ["batch_time"], "left_semi"
        )

    def _load(self, paths: list[str], file_format: str, schema: str) -> DataFrame:
        with settings.limit_listing_parallelism(self._spark):
            reader = self._spark.read.options(**self._options)
            df = reader.load(paths, file_format, schema + self._partitions)
        metadata_cols = [
            _folder_name().alias("folder"),
            "_metadata.file_name",
            "_metadata.file_size",
        ]
        return df.select("*", self._batch_time, *metadata_cols)

    def _holds_only_batches(self, root: str) -> bool:
        names = [
            name for name in folders.children(self._spark, root) if name[0] not in "_."
        ]
        return bool(names) and all(name.startswith("batch=") for name in names)


def read_lines(spark: SparkSession, pattern: str) -> DataFrame:
    """Read ``batch_time``, ``file_name`` and ``line`` from the directories matching ``pattern``."""
    return FileListing(spark, pattern).lines()


def read_unseen_lines(spark: SparkSession, pattern: str, seen: DataFrame) -> DataFrame:
    """Like :func:`read_lines`, but skip directories whose ``batch_time`` is in ``seen``."""
    listing = FileListing(spark, pattern)
    unseen = listing.batches().select("batch_time").subtract(seen.select("batch_time"))
    return listing.lines_in(workspace.checkpoint(unseen))


def read_posts(
    spark: SparkSession, pattern: str, on_malformed: OnMalformed = "fail"
) -> DataFrame:
    """Parse the output of :func:`read_lines` and return the valid rows with their post columns."""
    return post_json.decode(read_lines(spark, pattern), "line", on_malformed)


def write_batch(df: DataFrame, archive: str, batch_millis: int) -> None:
    """Archive the non-null strings of a single-column DataFrame as one batch.

    The write is idempotent: a batch that is already in the archive is left unchanged.
    """
    lines = df.dropna().select(_replace_line_breaks(df[0], " "))
    batch_dir = f"{archive}/batch={batch_millis}"
    folders.publish(df.sparkSession, batch_dir, lines.write.text)


def write_history(lines: DataFrame, archive: str) -> None:
    """Backfill a new archive from rows with ``batch_time``, ``file_name`` and ``line``.

    Each batch gets its own directory. Rows are range-partitioned, so a small batch becomes one
    file, while the files of a very large batch are written in parallel. The partition count is a
    multiple of the core count, so the last wave of tasks does not leave most cores idle.
    """
    spark = lines.sparkSession
    if folders.exists(spark, archive):
        raise FileExistsError(f"There already is an archive at {archive}")
    # JSON treats tabs and line breaks alike: valid between values, invalid inside a string.
    line = _replace_line_breaks(F.col("line"), "\t").alias("line")
    partition_cols = [
        F.unix_millis("batch_time").alias("batch"),
        F.crc32("file_name").alias("part"),
    ]
    num_cores = spark.sparkContext.defaultParallelism
    num_partitions = num_cores * max(1, math.ceil(len(lines.inputFiles()) / num_cores))
    partitioned_df = lines.select(*partition_cols, line).repartitionByRange(
        num_partitions, "batch", "part"
    )
    sorted_df = partitioned_df.sortWithinPartitions("batch", "part").drop("part")
    if mount_path := folders.mounted_at(spark, archive):
        folders.create(spark, archive)
        mounted.write_partitioned(sorted_df, mount_path)
    else:
        sorted_df.write.partitionBy("batch").text(archive)


def _replace_line_breaks(text: Column, replacement: str) -> Column:
    return F.replace(
        F.replace(text, F.lit("\r"), F.lit(replacement)),
        F.lit("\n"),
        F.lit(replacement),
    )


def _to_escaped_glob(local_path: str) -> str:
    return "file://" + re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", local_path)


def _folder_name() -> Column:
    return F.substring_index(F.substring_index("_metadata.file_path", "/", -2), "/", 1)


def _split_lines(content: Column) -> Column:
    """Split a file into lines like Spark's text reader, dropping the BOM and final line break."""
    bom_length = F.when(
        F.startswith(content, F.lit(BOM_UTF8)), len(BOM_UTF8)
    ).otherwise(0)
    ends_crlf, ends_lf, ends_cr = (
        F.endswith(content, F.lit(eol)) for eol in (b"\r\n", b"\n", b"\r")
    )
    eol_length = F.when(ends_crlf, 2).when(ends_lf | ends_cr, 1).otherwise(0)
    text = content.substr(
        bom_length + 1, F.length(content) - bom_length - eol_length
    ).cast("string")
    for line_break in ("\r\n", "\r"):
        text = F.replace(text, F.lit(line_break), F.lit("\n"))
    return F.split(text, "\n")
