"""Ridge regression of ratings on word counts."""

import math

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodwire import workspace
from moodwire.learning import bags, word_counts
from moodwire.operators import joins

# The empty string never occurs as a word, so it can serve as the key for the intercept.
CONSTANT = ""

MAX_DIRECTLY_SOLVED_WORDS = 2_000
# MLlib fetches the full model in each iteration, and larger vocabularies need more iterations.
MAX_MLLIB_WORDS = 5_000
MAX_MLLIB_ITERATIONS = 200
_MLLIB_TOLERANCE = 2e-5
_MAX_GRADIENT_STEPS = 2000
# The fit has converged once the loss can decrease by no more than about this fraction.
_LOSS_TOLERANCE = 0.005


def fit(examples: DataFrame, min_examples: int, penalty: float) -> DataFrame:
    """Fit weights that minimise squared error plus ``penalty`` times the squared word weights.

    ``examples`` has the columns ``words`` and ``rating``. The result has a row for each ``word``
    found in at least ``min_examples`` examples and one for :data:`CONSTANT`, with its example count
    in ``ratings`` and its ``weight``.
    """
    with bags.materialize_bags(
        examples.withColumn("words", F.array_append("words", CONSTANT))
    ) as bags_df:
        return _solve(bags_df, min_examples, penalty)


def _solve(examples: DataFrame, min_examples: int, penalty: float) -> DataFrame:
    """Run the conjugate gradient solver to convergence, keeping the model in a DataFrame.

    A model small enough to broadcast is warm-started by the broadcast solver, or by MLlib if it is
    tiny. That is much faster and usually passes the same convergence check immediately.
    """
    vocabulary = workspace.checkpoint(
        bags.aggregate_by_word(
            _deduplicate_words(examples), F.count("*").alias("ratings")
        ).filter((F.col("ratings") >= min_examples) | (F.col("word") == CONSTANT))
    )
    count, mean, stddev = examples.agg(
        F.count("*"), F.avg("rating"), F.stddev("rating")
    ).first()
    vocab_size = vocabulary.filter(F.col("word") != CONSTANT).count()
    if not stddev or not vocab_size:
        weight = F.when(F.col("word") == CONSTANT, mean).otherwise(0.0)
        return vocabulary.withColumn("weight", weight)
    initial_df = vocabulary.withColumn("weight", F.lit(0.0))
    if joins.fits_broadcast(vocabulary):
        if vocab_size <= MAX_MLLIB_WORDS:
            # MLlib averages the errors and divides the penalty by the label's standard deviation.
            warm_start_df = _fit_with_mllib(
                examples, vocab_size, reg_param=penalty * stddev / count
            )
        else:
            warm_start_df = _fit_by_broadcasts(examples, vocabulary, penalty)
        initial_df = workspace.checkpoint(vocabulary.join(warm_start_df, "word"))
    return _fit_by_conjugate_gradients(examples, initial_df, penalty)


def _fit_with_mllib(
    examples: DataFrame, vocab_size: int, reg_param: float
) -> DataFrame:
    """Fit weights for the ``vocab_size`` words with the highest document frequency."""
    texts = examples.withColumn("words", F.array_remove("words", CONSTANT))
    vectorizer = CountVectorizer(
        inputCol="words", outputCol="features", vocabSize=vocab_size
    )
    vectorizer_model = vectorizer.fit(_deduplicate_words(texts))
    regression = LinearRegression(
        labelCol="rating",
        regParam=reg_param,
        standardization=False,
        solver="normal" if vocab_size <= MAX_DIRECTLY_SOLVED_WORDS else "l-bfgs",
        maxIter=MAX_MLLIB_ITERATIONS,
        tol=_MLLIB_TOLERANCE,
    )
    with workspace.cached(
        vectorizer_model.transform(texts).select("features", "rating")
    ) as features:
        model = regression.fit(features)
    weights = {
        "word": [CONSTANT, *vectorizer_model.vocabulary],
        "weight": [model.intercept, *model.coefficients.toArray()],
    }
    return examples.sparkSession.createDataFrame(pa.table(weights))


def _fit_by_broadcasts(
    examples: DataFrame, vocabulary: DataFrame, penalty: float
) -> DataFrame:
    """Fit like :func:`_fit_by_conjugate_gradients`, but with the model as a broadcast vector."""
    totals_df = bags.aggregate_by_word(
        examples, F.sum("rating").cast("double").alias("residual")
    )
    model = totals_df.join(vocabulary, "word").toArrow().sort_by("word")
    ridge = np.where(model["word"].to_numpy() == CONSTANT, 0.0, penalty)
    preconditioner = model["ratings"].to_numpy() + ridge
    residual = model["residual"].to_numpy()
    weight = direction = np.zeros(len(model))
    (loss,), prev_rho = _totals(examples, F.col("rating") ** 2), math.inf
    with word_counts.repeated_products(
        examples, model["word"].combine_chunks()
    ) as multiply:
        for _ in range(_MAX_GRADIENT_STEPS):
            if residual @ residual <= _LOSS_TOLERANCE * penalty * loss:
                break
            rho = residual @ (residual / preconditioner)
            direction = residual / preconditioner + rho / prev_rho * direction
            response = multiply(direction) + ridge * direction
            step_size = rho / (direction @ response)
            weight, residual = (
                weight + step_size * direction,
                residual - step_size * response,
            )
            loss, prev_rho = loss - step_size * rho, rho
    weights = pa.table({"word": model["word"], "weight": weight})
    return examples.sparkSession.createDataFrame(weights)


def _fit_by_conjugate_gradients(
    examples: DataFrame, start: DataFrame, penalty: float
) -> DataFrame:
    """Solve the normal equations, preconditioned by word frequency, in one pass per iteration.

    Weights are initialised to zero, and the weights in ``start`` are the first search direction.
    """
    residual, direction, response = map(F.col, ("residual", "direction", "response"))
    ridge = F.when(F.col("word") == CONSTANT, 0.0).otherwise(penalty)
    scaled_residual = residual / (F.col("ratings") + ridge)
    state = (
        bags.aggregate_by_word(
            examples, F.sum("rating").cast("double").alias("residual")
        )
        .join(start.withColumnRenamed("weight", "direction"), "word")
        .withColumn("weight", F.lit(0.0))
    )
    (loss,) = _totals(examples, F.col("rating") ** 2)
    store = workspace.IterationStore()
    prev_rho = math.inf
    with bags.repeated_sums(examples, start) as sum_by_bag:
        for _ in range(_MAX_GRADIENT_STEPS):
            state = store.save(_with_response(state, sum_by_bag, ridge))
            slope, curvature = _totals(
                state, direction * residual, direction * response
            )
            step_size = slope / curvature if curvature else 0.0
            loss -= step_size * slope
            updates = {
                "weight": F.col("weight") + step_size * direction,
                "residual": residual - step_size * response,
            }
            state = state.withColumns(updates).drop("response")
            rho, residual_norm_sq = _totals(
                state, residual * scaled_residual, residual**2
            )
            if residual_norm_sq <= _LOSS_TOLERANCE * penalty * loss:
                return state.select("word", "ratings", "weight")
            next_direction = scaled_residual + rho / prev_rho * direction
            state, prev_rho = state.withColumn("direction", next_direction), rho
    raise RuntimeError("Ridge regression did not converge")


def _with_response(
    state: DataFrame, sum_up: bags.BagAggregator, ridge: Column
) -> DataFrame:
    """Add ``response``: the matrix of the normal equations times the search direction."""
    predictions = sum_up(state.select("word", "direction"))
    gram_product_df = bags.aggregate_by_word(
        predictions, F.sum("direction").alias("response")
    )
    response = F.col("response") + ridge * F.col("direction")
    return state.join(gram_product_df, "word").withColumn("response", response)


def _deduplicate_words(examples: DataFrame) -> DataFrame:
    return examples.withColumn("words", F.array_distinct("words"))


def _totals(rows: DataFrame, *exprs: Column) -> tuple[float, ...]:
    return tuple(rows.agg(*map(F.sum, exprs)).first())
