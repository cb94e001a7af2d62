"""Reporting jobs: the five rankings, and a word list's lowest- and highest-scoring words."""

from contextlib import ExitStack
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession

from moodwire import workspace
from moodwire.jobs import indexing
from moodwire.operators import lexicon, report
from moodwire.operators.parsing import OnMalformed
from moodwire.operators.scoring import Mode, Scorer
from moodwire.sources import archive, search_index, word_lists
from moodwire.sources.search_index import Query, SearchIndex


@dataclass(frozen=True)
class ReportJob:
    """Ranks the states and posts in the batch folders that match ``archive_pattern``.

    If ``index`` is set, the posts are loaded into it first. If ``search`` is also set, the report
    covers the matching indexed documents instead of the archive.
    """

    archive_pattern: str
    word_list: str | None = None
    mode: Mode = "pooled"
    index: SearchIndex | None = None
    search: Query | None = None
    on_malformed: OnMalformed = "fail"

    def run(self, spark: SparkSession) -> DataFrame:
        """Print the five rankings and return them."""
        if self.search and not self.index:
            raise ValueError("A search needs an index")
        scorer = Scorer(word_lists.read(spark, self.word_list))
        posts = archive.read_posts(spark, self.archive_pattern, self.on_malformed)
        with ExitStack() as stack:
            if self.index and not self.search:
                posts = stack.enter_context(
                    workspace.temporary_table(posts.drop("file_name"))
                )
            if self.index:
                indexing.load(posts, self.index)
            if self.search:
                posts = search_index.search(self.index, self.search)
            rankings = report.build_report(posts, scorer, self.mode)
        print_rankings(rankings)
        return rankings


def print_rankings(rankings: DataFrame) -> None:
    """Print the rankings by section. Sections are small, so collecting to the driver is safe."""
    rows = sorted(rankings.collect(), key=lambda row: row.rank_no)
    for section in (*report.STATE_SECTIONS, *report.POST_SECTIONS):
        print(f"\n{section.name.replace('_', ' ').capitalize()}")
        for row in rows:
            if row.section == section.name:
                text = "" if row.text is None else f"  {row.text!r}"
                print(f"{row.rank_no:4d}. {row.score:9.3f}  {row.item!r}{text}")


def report_extreme_words(
    spark: SparkSession,
    word_list_path: str | None,
    on_invalid: lexicon.OnInvalid = "fail",
    line_end: str | None = None,
) -> DataFrame:
    """Print and return the lowest- and highest-scoring words in a word list, including ties."""
    entries = word_lists.read(spark, word_list_path, on_invalid, line_end)
    extremes = workspace.checkpoint(lexicon.get_extreme_entries(entries))
    sorted_rows = extremes.orderBy("side", "word").toLocalIterator()
    for side, rows in groupby(sorted_rows, key=lambda row: row.side):
        print(f"\n{side.capitalize()} words")
        for row in rows:
            print(f"{row.score:4d}  {row.word}")
    return extremes
