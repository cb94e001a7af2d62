"""Bag-of-words aggregations used in the inner loop of iterative jobs."""

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodwire import workspace
from moodwire.functions.emotion import sum_columns
from moodwire.operators import joins

# Takes a lookup table with ``word`` and numeric columns. Returns the bags with at least one match,
# with each numeric column summed over the bag's words and the match count in ``known``.
BagAggregator = Callable[[DataFrame], DataFrame]


def materialize_bags(df: DataFrame) -> AbstractContextManager[DataFrame]:
    """Assign a ``bag_no`` to rows with a ``words`` array and materialize them for a ``with`` block."""
    return workspace.temporary_table(
        df.withColumn("bag_no", F.monotonically_increasing_id())
    )


def aggregate_by_word(bags: DataFrame, *aggregates: Column) -> DataFrame:
    """Explode the bags into word occurrences and aggregate by ``word``."""
    return bags.withColumn("word", F.explode("words")).groupBy("word").agg(*aggregates)


@contextmanager
def repeated_sums(bags: DataFrame, largest_table: DataFrame) -> Iterator[BagAggregator]:
    """Cache bags for repeated aggregation, with no reshuffle if the lookups can be broadcast."""
    partitioned_bags = workspace.spread(bags, "bag_no").sortWithinPartitions("bag_no")
    occurrences = partitioned_bags.select("bag_no", F.explode("words").alias("word"))
    with (
        workspace.cached(partitioned_bags),
        joins.repeated_join(occurrences, ["word"], largest_table) as join_values,
    ):

        def sum_by_bag(word_values: DataFrame) -> DataFrame:
            aggregates = [
                F.count("*").alias("known"),
                *sum_columns(*word_values.drop("word").columns),
            ]
            bag_totals = join_values(word_values).groupBy("bag_no").agg(*aggregates)
            return partitioned_bags.join(bag_totals.hint("merge"), "bag_no")

        yield sum_by_bag
