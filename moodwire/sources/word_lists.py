"""Word list files: UTF-8 text with one ``word<TAB>score`` entry per line and no header."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodwire import schemas
from moodwire.operators import lexicon, ordering
from moodwire.sources import editions, folders
from moodwire.sources.starter_words import WORDS_BY_SCORE


def read_lines(
    spark: SparkSession, path: str, line_end: str | None = None
) -> DataFrame:
    """Read a file, or a directory's files in name order, as ``line`` and 1-based ``line_no``.

    ``line_end`` is the line separator. By default, any standard line break is accepted.
    """
    path = editions.current_version_path(spark, path)
    lines = spark.read.text(path, lineSep=line_end).select(
        F.col("value").alias("line"),
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.monotonically_increasing_id().alias("read_order"),
    )
    sort_columns = ["file_path", "file_block_start", "read_order"]
    numbered = ordering.add_row_numbers(
        lines, sort_columns, "line_no", at_most=folders.size(spark, path)
    )
    return numbered.select("line_no", "line")


def read(
    spark: SparkSession,
    path: str | None,
    on_invalid: lexicon.OnInvalid = "fail",
    line_end: str | None = None,
) -> DataFrame:
    """Read word list entries from ``path``, or use :func:`load_starter_entries` if it is None."""
    if path is None:
        return load_starter_entries(spark)
    return lexicon.parse_lines(read_lines(spark, path, line_end), on_invalid)


def load_starter_entries(spark: SparkSession) -> DataFrame:
    """Load the entries of the small word list bundled with the library."""
    pairs = (
        (word, score)
        for score, words in WORDS_BY_SCORE.items()
        for word in words.split()
    )
    entries = [(line_no, *pair) for line_no, pair in enumerate(pairs, 1)]
    return spark.createDataFrame(entries, schemas.LEXICON_ENTRY)


def write(entries: DataFrame, path: str, order: str = "word") -> None:
    """Overwrite the word list at ``path``. Tabs and line breaks inside words become spaces."""
    line = F.concat_ws("\t", F.translate("word", "\t\r\n", "   "), "score")
    write_lines(entries.withColumn("line", line), path, order)


def write_lines(lines: DataFrame, path: str, order: str = "line_no") -> None:
    """Overwrite the word list at ``path`` with the ``line`` column, sorted by ``order``."""
    editions.replace(
        lines.sparkSession, path, lines.orderBy(order).select("line").write.text
    )
