"""Cluster cities by sentiment profile, such as positive, negative, polarized or neutral."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodwire.learning import kmeans


def cluster_cities(
    scored_posts: DataFrame, num_clusters: int = 5, min_posts: int = 3, seed: int = 0
) -> DataFrame:
    """Cluster known cities with k-means on their shares of negative and positive posts."""
    sentiment = F.col("sentiment")
    city_features = (
        scored_posts.filter("state_code != '' AND city != ''")
        .groupBy("state_code", "city")
        .agg(
            F.count("*").alias("posts"),
            (F.count_if(sentiment < 0) / F.count("*")).alias("negative_share"),
            (F.count_if(sentiment > 0) / F.count("*")).alias("positive_share"),
        )
        .filter(F.col("posts") >= min_posts)
        .withColumns(
            {"point": F.array("negative_share", "positive_share"), "weight": F.lit(1.0)}
        )
    )
    return kmeans.assign_clusters(city_features, num_clusters, seed).drop(
        "point", "weight"
    )
