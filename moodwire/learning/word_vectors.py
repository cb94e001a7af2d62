"""Word embeddings that are close together for words used in similar posts.

Every word starts as a random vector and is repeatedly replaced by the mean of the other words in
its posts. This is a random projection of the co-occurrence matrix, as in Chen et al., "Fast and
Accurate Network Embeddings via Very Sparse Random Projection" (2019). It needs one sum per post
and never generates word pairs. Posts are summed in blocks, so a word's vector is shuffled once per
block that uses the word rather than once per post, regardless of vocabulary size.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodwire import workspace
from moodwire.functions import emotion
from moodwire.functions.text import extract_words
from moodwire.learning import bags

# Approximate number of word occurrences that a task holds in memory at once.
WORDS_PER_BLOCK = 2_000_000

# Links, mentions and HTML entities, which carry no information about a post's topic.
_MARKUP = r"https?://\S+|@\w+|&\w+;"
# Pseudo-count of zero-vector posts per word, which keeps rare words from becoming outliers.
_SHRINKAGE_POSTS = 20
# One pass is too noisy; more than two oversmooth the weaker topics.
_PASSES = 2


def extract_content_words(text: Column | str = "text") -> Column:
    """Return the sorted, distinct words of a text after stripping markup."""
    return F.sort_array(
        F.array_distinct(extract_words(F.regexp_replace(text, _MARKUP, " ")))
    )


def train_word_vectors(
    posts: DataFrame,
    word_scores: DataFrame | None = None,
    dimensions: int = 24,
    seed: int = 0,
) -> DataFrame:
    """Train a vector for every ``word``, however rare, and count its distinct ``posts``.

    The norm of ``vector`` ranges from 0, if the word's co-occurrences are explained by chance, to 1,
    if they clearly are not. ``strength`` increases with how specific the word is to one kind of
    post. Given ``word_scores``, a resolved lexicon, one dimension encodes sentiment instead of topic.
    """
    axes = [f"axis_{i}" for i in range(dimensions)]
    store = workspace.IterationStore()
    with bags.materialize_bags(
        posts.select(extract_content_words().alias("words")).distinct()
    ) as texts:
        blocks = _assign_blocks(texts)
        occurrences = blocks.select("block", F.explode("words").alias("word"))
        with workspace.temporary_table(
            occurrences.groupBy("block", "word").count()
        ) as block_counts:
            initial_coords = {axis: _random_coordinate(axis, seed) for axis in axes}
            post_counts = block_counts.groupBy("word").agg(
                F.sum("count").alias("posts")
            )
            coordinates = store.save(post_counts.withColumns(initial_coords))
            if word_scores is not None:
                coordinates = store.save(
                    _replace_axis_with_scores(axes[0], coordinates, word_scores)
                )
            for _ in range(_PASSES):
                centred_df = _mean_centre(coordinates, axes)
                coordinates = store.save(
                    _compute_mean_context(centred_df, blocks, block_counts, axes)
                )
    return workspace.checkpoint(
        _mean_centre(coordinates, axes)
        .select("word", "posts", "noise", F.array(*axes).alias("vector"))
        .withColumn("energy", dot("vector", "vector"))
        .withColumn("strength", F.expr("sqrt(greatest(energy - noise, 0))"))
        .withColumn("scale", F.expr("nvl(try_divide(strength, energy), 0)"))
        .selectExpr(
            "word", "posts", "strength", "transform(vector, x -> x * scale) AS vector"
        )
    )


def dot(left: Column | str, right: Column | str) -> Column:
    """Return the dot product: for word vectors, cosine similarity discounted for uncertainty."""
    products = F.zip_with(left, right, lambda x, y: x * y)
    return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)


def _assign_blocks(texts: DataFrame) -> DataFrame:
    """Return the ``words`` of non-empty texts, with a ``block`` ID shared by consecutive texts."""
    (mean_size,) = texts.agg(F.avg(F.size("words"))).first()
    block_size = max(int(WORDS_PER_BLOCK / max(mean_size or 1, 1)), 1)
    return texts.filter(F.size("words") > 0).selectExpr(
        f"bag_no DIV {block_size} AS block", "words"
    )


def _random_coordinate(axis: str, seed: int) -> Column:
    return F.expr(
        f"signum(xxhash64(word, '{axis}', {seed})) / sqrt(posts + {_SHRINKAGE_POSTS})"
    )


def _replace_axis_with_scores(
    axis: str, coordinates: DataFrame, word_scores: DataFrame
) -> DataFrame:
    """Replace one random axis with the scores, scaled to twice its weighted sum of squares."""
    scored_df = coordinates.join(word_scores.select("word", "score"), "word", "left")
    ratio = f"try_divide(sum(posts * pow({axis}, 2)), sum(posts * pow(score, 2)))"
    (scale,) = scored_df.selectExpr(f"sqrt(2 * {ratio})").first()
    return scored_df.withColumn(axis, F.zeroifnull(F.col("score") * scale)).drop(
        "score"
    )


def _mean_centre(coordinates: DataFrame, axes: list[str]) -> DataFrame:
    """Subtract the mean weighted by post count, which would otherwise dominate the differences."""
    means = coordinates.selectExpr(
        *(f"sum({axis} * posts) / sum(posts)" for axis in axes)
    ).first()
    return coordinates.withColumns(
        {axis: F.col(axis) - mean for axis, mean in zip(axes, means)}
    )


def _compute_mean_context(
    coordinates: DataFrame, blocks: DataFrame, block_counts: DataFrame, axes: list[str]
) -> DataFrame:
    """Compute each word's mean context vector from its posts' sums, minus its own contribution.

    ``noise`` is the expected squared norm if those posts were uncorrelated.
    """
    block_vectors = block_counts.join(coordinates, "word").select(
        "block", "word", *axes
    )
    block_sums = _compute_context_sums(blocks, block_vectors, axes)
    contexts = block_sums.groupBy("word").agg(
        *emotion.sum_columns(*block_sums.drop("word").columns)
    )
    weight = f"(posts + {_SHRINKAGE_POSTS})"
    means = (f"(total_{axis} - part * {axis}) / {weight} AS {axis}" for axis in axes)
    noise = f"squares / pow({weight}, 2) AS noise"
    return coordinates.join(contexts, "word").selectExpr("word", "posts", noise, *means)


def _compute_context_sums(
    blocks: DataFrame, coordinates: DataFrame, axes: list[str]
) -> DataFrame:
    """Sum post vectors per block and ``word``, weighting each by 1 / its number of other words.

    ``part`` is the sum of those weights, and ``squares`` sums the weighted vectors' squared norms.
    """

    def sum_block(texts: pa.Table, vectors: pa.Table) -> pa.Table:
        sizes = pc.list_value_length(texts["words"]).to_numpy().astype(np.intp)
        offsets = np.cumsum(sizes) - sizes
        word_ids = pc.index_in(
            pc.list_flatten(texts["words"]), vectors["word"].combine_chunks()
        )
        word_ids = word_ids.to_numpy().astype(np.intp)

        def sum_by_word(post_values: np.ndarray) -> np.ndarray:
            return np.bincount(word_ids, post_values.repeat(sizes), len(vectors))

        weights = 1 / np.maximum(sizes - 1, 1)
        squared_norms = np.zeros(len(sizes))
        totals = []
        for axis in axes:
            weighted_sums = (
                np.add.reduceat(vectors[axis].to_numpy()[word_ids], offsets) * weights
            )
            squared_norms += weighted_sums * weighted_sums
            totals.append(sum_by_word(weighted_sums))
        columns = [
            vectors["word"],
            sum_by_word(weights),
            sum_by_word(squared_norms),
            *totals,
        ]
        return pa.table(columns, ["word", *column_names])

    column_names = ["part", "squares", *(f"total_{axis}" for axis in axes)]
    schema = ", ".join(["word string", *(f"{name} double" for name in column_names)])
    cogrouped = blocks.groupBy("block").cogroup(coordinates.groupBy("block"))
    return cogrouped.applyInArrow(sum_block, schema)
