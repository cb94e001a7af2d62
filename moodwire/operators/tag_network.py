"""Build and analyze the hashtag co-occurrence graph.

Pairs are generated within each post rather than by joining posts on a tag, so the cost of a popular
tag is linear in its post count. Posts with identical tags are first aggregated into one *tag set*.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodwire import workspace
from moodwire.functions import emotion
from moodwire.functions.text import normalize_hashtags
from moodwire.operators import communities, graphs, joins, ordering

# Generate pairs in blocks of this size to distribute very long tag arrays across tasks.
TAGS_PER_BLOCK = 64


def aggregate_tag_sets(posts: DataFrame, sum_cols: Sequence[str] = ()) -> DataFrame:
    """Group posts by their sorted ``tags`` array, counting ``posts`` and summing ``sum_cols``."""
    return workspace.materialize(
        posts.filter(F.size("hashtags") > 0)
        .groupBy(F.sort_array(normalize_hashtags()).alias("tags"))
        .agg(F.count("*").alias("posts"), *emotion.sum_columns(*sum_cols))
        .withColumn("set_id", F.monotonically_increasing_id())
    )


def find_frequent_pairs(
    posts: DataFrame, min_posts: int, sum_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the pairs ``tag_a`` < ``tag_b`` that co-occur in at least ``min_posts`` posts.

    ``posts`` is the co-occurrence count, and ``sum_cols`` are summed over the same posts.
    ``posts_a`` and ``posts_b`` are each tag's overall post count. Tags with fewer than
    ``min_posts`` posts are pruned before pairs are generated.
    """
    measures = ["posts", *sum_cols]
    tag_sets = aggregate_tag_sets(posts, sum_cols)
    frequent_tags = (
        _explode_tag_sets(tag_sets)
        .groupBy("tag")
        .agg(F.sum("posts").alias("tag_posts"))
        .filter(F.col("tag_posts") >= min_posts)
    )
    pruned_sets = (
        joins.salted_join(
            _explode_tag_sets(tag_sets.filter(F.size("tags") > 1)),
            frequent_tags,
            ["tag"],
        )
        .groupBy("set_id", *measures)
        .agg(F.sort_array(F.collect_list(F.struct("tag", "tag_posts"))).alias("tags"))
    )
    return (
        _aggregate_cooccurrences(pruned_sets, measures)
        .filter(F.col("posts") >= min_posts)
        .select("one.tag", "other.tag", "one.tag_posts", "other.tag_posts", *measures)
        .toDF("tag_a", "tag_b", "posts_a", "posts_b", *measures)
    )


def pairs(scored_posts: DataFrame, min_posts: int = 2) -> DataFrame:
    """Return co-occurring tags with their mean sentiment and ``lift`` (observed / expected)."""
    expected_count = (
        F.col("posts_a").cast("double") * F.col("posts_b") / scored_posts.count()
    )
    return find_frequent_pairs(scored_posts, min_posts, ["sentiment"]).select(
        "tag_a",
        "tag_b",
        "posts",
        (F.col("posts") / expected_count).alias("lift"),
        emotion.mean_score("sentiment"),
    )


def cluster_tags(
    posts: DataFrame, min_posts: int = 2, min_overlap_percent: int = 5
) -> DataFrame:
    """Cluster tags into campaigns: connected components, each labelled by its minimum tag.

    Two tags share an edge if they co-occur in at least ``min_posts`` posts and the Jaccard
    similarity of their posts is at least ``min_overlap_percent`` percent.
    """
    union_count = F.col("posts_a") + F.col("posts_b") - F.col("posts")
    edges = workspace.materialize(
        find_frequent_pairs(posts, min_posts).filter(
            F.col("posts") * 100 >= union_count * min_overlap_percent
        )
    )
    tag_counts = (
        edges.select("tag_a", "posts_a")
        .union(edges.select("tag_b", "posts_b"))
        .distinct()
    )
    components = graphs.connected_components(edges.select("tag_a", "tag_b")).toDF(
        "tag", "cluster_tag"
    )
    cluster_sizes = components.groupBy("cluster_tag").agg(
        F.count("*").alias("cluster_size")
    )
    return (
        joins.salted_join(components, cluster_sizes, ["cluster_tag"])
        .join(tag_counts.toDF("tag", "posts"), "tag")
        .select("tag", "cluster_tag", "cluster_size", "posts")
    )


def compute_centrality(posts: DataFrame) -> DataFrame:
    """Compute PageRank for each co-occurring tag, weighting edges by co-occurrence count."""
    edges = _aggregate_cooccurrences(aggregate_tag_sets(posts), ["posts"])
    return graphs.page_rank(edges).toDF("tag", "neighbours", "centrality")


def assign_communities(tag_sets: DataFrame, resolution: float = 1.0) -> DataFrame:
    """Assign a ``community`` to each co-occurring ``tag`` from :func:`aggregate_tag_sets`.

    Each post contributes one unit of weight per tag, split across the edges to its other tags, so
    that posts with many tags do not merge unrelated communities. Weights are stored as integer
    millionths so that their sum does not depend on aggregation order.
    """
    weight_per_post = F.ceil(1_000_000 / F.greatest(F.size("tags") - 1, F.lit(1)))
    edges = _aggregate_cooccurrences(
        tag_sets.withColumn("weight", F.col("posts") * weight_per_post), ["weight"]
    )
    return communities.detect_communities(edges, resolution).toDF("tag", "community")


def community_emotion(
    scored_posts: DataFrame, top_tags: int = 10, resolution: float = 1.0
) -> DataFrame:
    """Return each community's size, top tags and emotion, labelled by its most frequent tag.

    A post counts once in every community that one of its tags belongs to. A higher ``resolution``
    gives smaller communities.
    """
    tag_sets = aggregate_tag_sets(scored_posts, ["sentiment", "passion"])
    assigned_tags = joins.lookup_join(
        _explode_tag_sets(tag_sets), assign_communities(tag_sets, resolution), ["tag"]
    )
    totals = (
        assigned_tags.select("community", "set_id", *emotion.TOTAL_COLUMNS)
        .distinct()
        .groupBy("community")
        .agg(*emotion.sum_columns(*emotion.TOTAL_COLUMNS))
    )
    tag_counts = assigned_tags.groupBy("community", "tag").agg(
        *emotion.sum_columns("posts")
    )
    community_sizes = tag_counts.groupBy("community").agg(F.count("*").alias("tags"))
    community_top_tags = ordering.collect_top_n(
        tag_counts, "community", [F.desc("posts"), "tag"], "tag", top_tags
    )
    community_tag = F.col("top_tags")[0].alias("community_tag")
    return (
        totals.join(community_sizes, "community")
        .join(community_top_tags.toDF("community", "top_tags"), "community")
        .select(
            community_tag,
            "tags",
            "top_tags",
            *emotion.TOTAL_COLUMNS,
            *emotion.mean_scores(),
        )
    )


def _explode_tag_sets(tag_sets: DataFrame) -> DataFrame:
    return tag_sets.withColumn("tag", F.explode("tags")).drop("tags")


def _aggregate_cooccurrences(tag_sets: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Sum ``measures`` for each tag pair, ``one`` < ``other``, that co-occurs in a tag set."""

    def explode_block_starts(first_index: Column) -> Column:
        return F.explode(F.sequence(first_index, F.size("tags"), F.lit(TAGS_PER_BLOCK)))

    def slice_block(start_col: str) -> Column:
        return F.slice("tags", F.col(start_col), TAGS_PER_BLOCK)

    block_pairs = (
        tag_sets.filter(F.size("tags") > 1)
        .withColumn("start", explode_block_starts(F.lit(1)))
        .withColumn("other_start", explode_block_starts(F.col("start")))
        .withColumns(
            {"block": slice_block("start"), "other_block": slice_block("other_start")}
        )
    )
    return (
        workspace.spread(block_pairs.drop("tags"), "set_id", "start", "other_start")
        .withColumn("one", F.explode("block"))
        .withColumn("other", F.explode("other_block"))
        .filter(F.col("one") < F.col("other"))
        .groupBy("one", "other")
        .agg(*emotion.sum_columns(*measures))
    )
