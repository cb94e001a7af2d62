"""Machine learning queries for word scores, moods, topics and similar words."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodwire.jobs import training
from moodwire.learning import propagation, suggestions, topics, word_vectors
from moodwire.learning.ratings import RatingModel
from moodwire.operators import lexicon, tracks
from moodwire.sources.capture import Capture
from moodwire.streaming import post_scoring
from moodwire.streaming.runner import AVAILABLE_NOW


def learn_mood_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a mood classifier on ratings and return its prediction for each rating."""
    capture = Capture(spark, data_dir)
    return training.train_mood_classifier(
        capture.texts("rated_posts"), capture.output("model")
    )


def learn_word_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit additive word weights that predict human ratings, and export them as a word list."""
    capture = Capture(spark, data_dir)
    return training.learn_word_list(
        capture.texts("rated_posts"), capture.output("word_list")
    )


def stream_learned_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a rating model and return streamed posts with their predicted rating and sentiment."""
    capture = Capture(spark, data_dir)
    model_path = capture.output("model")
    RatingModel.fit(capture.texts("rated_posts"), min_ratings=2, penalty=4.0).save(
        model_path
    )
    return post_scoring.score_with_model(
        capture.stream("posts"),
        capture.scorer(),
        model_path,
        capture.output("job"),
        AVAILABLE_NOW,
    )


def word_score_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest scores for out-of-vocabulary words from the lexicon words they co-occur with."""
    capture = Capture(spark, data_dir)
    return propagation.suggest_scores(capture.texts("posts"), capture.scorer())


def post_topic_emotion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract topics from posts and return each topic's top words, size and emotion."""
    return topics.summarize_topic_emotion(Capture(spark, data_dir).scored_posts())


def similar_word_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest words similar in usage or spelling to tracked keywords and lexicon entries."""
    capture = Capture(spark, data_dir)
    keywords = tracks.keywords(capture.table("track_terms")).select(
        F.lit("keyword"), "word"
    )
    resolved_entries = lexicon.resolve_entries(capture.table("lexicon"))
    lexicon_words = resolved_entries.select(F.lit("word_list"), "word")
    vectors = word_vectors.train_word_vectors(capture.texts("posts"), resolved_entries)
    return suggestions.suggest_words(
        vectors, keywords.union(lexicon_words).toDF("source", "word")
    )
