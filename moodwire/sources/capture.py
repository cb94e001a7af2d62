"""Captures: point-in-time snapshots of the feed and data stores, saved as Parquet tables.

Analyses read a capture's tables directly. Jobs that use live stores can also run against a
capture, for a backfill or a dry run, by restoring the stores into the shared directory.
"""

from collections.abc import Iterable
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodwire import schemas, workspace
from moodwire.operators import joins, lexicon
from moodwire.operators.scoring import Scorer
from moodwire.operators.tracks import TrackMatcher
from moodwire.sources import archive, folders, word_lists
from moodwire.sources.file_streams import open_stream
from moodwire.sources.search_index import TableIndex
from moodwire.sources.topics import TableTopic

TABLES = {
    "posts": f"{schemas.POST}, batch_time timestamp",
    "raw_statuses": schemas.DELIVERY,
    "archive_lines": schemas.ARCHIVE_LINE,
    "topic_messages": schemas.MESSAGE,
    "index_docs": schemas.POST,
    "rated_posts": schemas.RATED_POST,
    "lexicon": schemas.LEXICON_ENTRY,
    "lexicon_lines": schemas.LEXICON_LINE,
    "track_terms": schemas.TRACK_TERM,
}


class Capture:
    """A set of read-only tables at ``<path>/<name>.parquet``, each a file or a directory."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path

    def table(self, name: str) -> DataFrame:
        """Read one of the tables in :data:`TABLES`."""
        return self.spark.read.schema(TABLES[name]).parquet(self._location(name))

    def texts(self, name: str) -> DataFrame:
        """Like :meth:`table`, but repartition small tables to parallelize per-row text parsing."""
        return workspace.repartition_if_small(self.table(name), self._location(name))

    def stream(self, name: str) -> DataFrame:
        """Like :meth:`texts`, but return a streaming DataFrame."""
        # A file stream requires a directory or a glob; the braces turn a file path into a glob.
        stream_df = open_stream(self.spark, self._location(f"{{{name}}}"), TABLES[name])
        return workspace.repartition_if_small(stream_df, self._location(name))

    def halves(self, name: str, time_col: str) -> tuple[DataFrame, DataFrame]:
        """Split a table into rows up to and after the mean ``time_col``, for a two-step replay."""
        df = self.texts(name)
        epoch_seconds = F.unix_seconds(time_col)
        is_early = epoch_seconds <= df.agg(F.avg(epoch_seconds)).first()[0]
        return df.filter(is_early), df.filter(~is_early)

    def scorer(self) -> Scorer:
        """Build a scorer from the current lexicon."""
        return Scorer(self.table("lexicon"))

    def proposed_entries(self) -> DataFrame:
        """Parse the proposed lexicon, skipping invalid entries."""
        return lexicon.parse_lines(self.table("lexicon_lines"), on_invalid="skip")

    def scored_posts(self) -> DataFrame:
        """Return the posts with their sentiment and passion scores."""
        return self.scorer().per_post(self.texts("posts"))

    def track_matcher(self) -> TrackMatcher:
        """Build a matcher for the tracked keyword lists."""
        return TrackMatcher(self.table("track_terms"))

    def output(self, name: str) -> str:
        """Return an output path in the shared directory that is unique to this instance."""
        return f"{self._output_folder}/{name}"

    def new_topic(self, name: str) -> TableTopic:
        """Create an empty topic."""
        return TableTopic(self.spark, self.output(name))

    def restore_topic(self) -> TableTopic:
        """Create a topic populated with the captured messages."""
        topic = self.new_topic("restored")
        topic.restore(self.table("topic_messages"))
        return topic

    def messages_around(self, cutoff: datetime) -> tuple[DataFrame, DataFrame]:
        """Split messages into those in the topic at ``cutoff`` and the rest, for a two-step replay.

        In each partition, the second part starts at the first offset sent at or after ``cutoff``.
        """
        messages = self.table("topic_messages")
        later_messages = messages.filter(F.col("sent_at") >= F.lit(cutoff))
        end_offsets = later_messages.groupBy("partition_no").agg(
            F.min("msg_offset").alias("end")
        )
        joined_df = joins.lookup_join(messages, end_offsets, ["partition_no"], "left")
        is_later = (F.col("msg_offset") >= F.col("end")).eqNullSafe(True)
        return joined_df.filter(~is_later).drop("end"), joined_df.filter(is_later).drop(
            "end"
        )

    def new_index(self) -> TableIndex:
        """Create an empty search index."""
        return TableIndex(self.spark, self.output("index"))

    def restore_index(self) -> TableIndex:
        """Create a search index populated with the captured documents."""
        index = self.new_index()
        index.table.replace(self.table("index_docs"))
        return index

    def restore_word_list(self) -> str:
        """Write the current lexicon to a file and return its path."""
        path = self.output("word_list")
        word_lists.write(self.table("lexicon"), path, order="line_no")
        return path

    def restore_proposed_word_list(self) -> str:
        """Write the lines of the proposed lexicon to a file and return its path."""
        path = self.output("proposed_word_list")
        word_lists.write_lines(self.table("lexicon_lines"), path)
        return path

    def restore_archive(self) -> str:
        """Write the archive as text files and return a glob matching its batch directories."""
        path = self.output("archive")
        archive.write_history(self.table("archive_lines"), path)
        return archive.all_batches_glob(path)

    def remove_restored_batches(self, names: Iterable[str]) -> None:
        """Delete batch directories from this instance's :meth:`restore_archive` output."""
        folders.remove_children(self.spark, self.output("archive"), names)

    def _location(self, name: str) -> str:
        return f"{self.path}/{name}.parquet"

    @cached_property
    def _output_folder(self) -> str:
        return workspace.new_folder_path(self.spark, "run")
