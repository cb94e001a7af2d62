"""Jobs that train models on human ratings and save the results."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodwire import workspace
from moodwire.functions import emotion
from moodwire.learning import ratings
from moodwire.learning.ratings import MoodModel, RatingModel
from moodwire.sources import word_lists


def train_mood_classifier(
    ratings_df: DataFrame, model_path: str, hold_out_every: int = 5
) -> DataFrame:
    """Train and save a mood model, print its held-out accuracy, and return all predictions.

    Ratings whose id is a multiple of ``hold_out_every`` are held out as the test set.
    """
    split_df = ratings.filter_valid_ratings(ratings_df).withColumn(
        "held_out", F.col("rating_id") % hold_out_every == 0
    )
    model = MoodModel.fit(split_df.filter(~F.col("held_out")))
    model.save(model_path)
    predictions = workspace.checkpoint(
        model.predict(split_df).select(
            "rating_id",
            "held_out",
            emotion.mood("rating").alias("rated_mood"),
            "predicted_mood",
        )
    )
    is_correct = F.col("rated_mood") == F.col("predicted_mood")
    test_count, correct_count = (
        predictions.filter("held_out").agg(F.count("*"), F.count_if(is_correct)).first()
    )
    print(
        f"Held-out accuracy: {correct_count / test_count:.1%} of {test_count}"
        if test_count
        else "Nothing held out"
    )
    return predictions


def learn_word_list(ratings_df: DataFrame, path: str) -> DataFrame:
    """Fit word weights, write them as a word list with integer scores, and return the weights."""
    model = RatingModel.fit(ratings_df)
    word_lists.write(model.as_word_list(), path)
    return model.weights
