"""Queries for reading, comparing and evaluating lexicons."""

from pyspark.sql import DataFrame, SparkSession

from moodwire.jobs import exports, reports
from moodwire.operators import lexicon, lexicon_review, ordering
from moodwire.operators.scoring import Scorer
from moodwire.plans import shared_sql as sql
from moodwire.sources import word_lists
from moodwire.sources.capture import Capture


def lexicon_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the proposed lexicon file into typed entries, flagging lines that would fail a job."""
    capture = Capture(spark, data_dir)
    path = capture.restore_proposed_word_list()
    parsed_entries = word_lists.read(spark, path, on_invalid="flag", line_end="\n")
    # Join on position: file line numbers are contiguous from 1, but captured ones may not be.
    captured_line_numbers = capture.table("lexicon_lines").select("line_no")
    positions = ordering.add_row_numbers(captured_line_numbers, ["line_no"], "position")
    entries_by_position = parsed_entries.withColumnRenamed("line_no", "position")
    return positions.join(entries_by_position, "position").drop("position")


LEXICON_SCAN_SQL = f"""
    SELECT line_no, if(score IS NULL, NULL, word) AS word, score,
        CASE WHEN field = '' THEN 'no_score' WHEN score IS NULL THEN 'bad_score' END AS problem
    FROM {sql.PROPOSED_LINES}"""


def lexicon_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the word list job to report the proposed lexicon's lowest- and highest-scoring words."""
    path = Capture(spark, data_dir).restore_proposed_word_list()
    return reports.report_extreme_words(spark, path, on_invalid="skip", line_end="\n")


LEXICON_EXTREMES_SQL = f"""
    WITH entries AS {sql.PROPOSED_ENTRIES}
    (SELECT 'harshest' AS side, word, score FROM entries QUALIFY score = min(score) OVER ())
    UNION ALL (SELECT 'nicest', word, score FROM entries QUALIFY score = max(score) OVER ())"""


def harshest_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all entries tied for the lowest score in the current lexicon."""
    extremes = lexicon.get_extreme_entries(Capture(spark, data_dir).table("lexicon"))
    return extremes.filter("side = 'harshest'").drop("side")


HARSHEST_WORDS_SQL = (
    "SELECT word, score FROM lexicon QUALIFY score = min(score) OVER ()"
)


def nicest_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all entries tied for the highest score in the current lexicon."""
    extremes = lexicon.get_extreme_entries(Capture(spark, data_dir).table("lexicon"))
    return extremes.filter("side = 'nicest'").drop("side")


NICEST_WORDS_SQL = "SELECT word, score FROM lexicon QUALIFY score = max(score) OVER ()"


def words_by_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group lexicon entries by score."""
    return lexicon.words_by_score(Capture(spark, data_dir).table("lexicon"))


WORDS_BY_SCORE_SQL = """
    SELECT score, list_sort(list(word)) AS words, count(*) AS entries FROM lexicon GROUP BY score"""


def lexicon_resolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the proposed lexicon by word, save it and diff it against the current one."""
    capture = Capture(spark, data_dir)
    return exports.resolve_word_list(
        capture.proposed_entries(), capture.table("lexicon"), capture.output("resolved")
    )


LEXICON_RESOLVE_SQL = f"""
    SELECT word, proposed.score, coalesce(entries, 0) AS entries, in_use.score AS old_score,
        CASE WHEN in_use.score IS NULL THEN 'added' WHEN proposed.score IS NULL THEN 'removed'
            WHEN proposed.score <> in_use.score THEN 'rescored' ELSE 'same' END AS change
    FROM (
        SELECT word, arg_max(score, line_no) AS score, count(*) AS entries
        FROM {sql.PROPOSED_ENTRIES} GROUP BY word) proposed
    FULL JOIN {sql.resolve_entries()} in_use USING (word)"""


def lexicon_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each lexicon entry as used in posts, unused, overridden or unmatchable."""
    capture = Capture(spark, data_dir)
    return lexicon_review.compute_entry_usage(
        capture.texts("posts"), capture.table("lexicon")
    )


LEXICON_USAGE_SQL = f"""
    WITH numbered AS (SELECT text, row_number() OVER () AS row_no FROM posts),
    counts AS (
        SELECT word, count(*) AS uses, count(DISTINCT row_no) AS users
        FROM (SELECT row_no, unnest({sql.words()}) AS word FROM numbered) GROUP BY word)
    SELECT line_no, word, score, coalesce(uses, 0) AS occurrences, coalesce(users, 0) AS posts,
        CASE WHEN NOT regexp_full_match(word, '[a-z0-9_]+') THEN 'unmatchable'
            WHEN line_no < max(line_no) OVER (PARTITION BY word) THEN 'overridden'
            WHEN uses IS NULL THEN 'unused' ELSE 'used' END AS status
    FROM lexicon LEFT JOIN counts USING (word)"""


def lexicon_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the per-state impact of switching to the proposed lexicon."""
    capture = Capture(spark, data_dir)
    proposed_scorer = Scorer(capture.proposed_entries())
    return lexicon_review.compute_change_impact(
        capture.texts("posts"), capture.scorer(), proposed_scorer
    )


_SCORED_BEFORE = f"(SELECT state_code, text, sentiment AS was FROM {sql.SCORED_POSTS})"
LEXICON_CHANGE_IMPACT_SQL = f"""
    SELECT *, row_number() OVER (ORDER BY old_score DESC, state_code)::INT AS old_rank,
        row_number() OVER (ORDER BY new_score DESC, state_code)::INT AS new_rank
    FROM (
        SELECT state_code, count(*) AS posts, count(*) FILTER (was <> sentiment) AS changed,
            count(*) FILTER (sign(was) * sign(sentiment) < 0) AS flipped,
            sum(was) / count(*) AS old_score, sum(sentiment) / count(*) AS new_score
        FROM {sql.with_scores(_SCORED_BEFORE, sql.PROPOSED_ENTRIES)} GROUP BY state_code)"""


def lexicon_vs_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix of lexicon sentiment against human ratings."""
    capture = Capture(spark, data_dir)
    return lexicon_review.compute_confusion_matrix(
        capture.texts("rated_posts"), capture.scorer()
    )


LEXICON_VS_RATINGS_SQL = f"""
    WITH moods AS (SELECT unnest(['negative', 'neutral', 'positive'])),
    judged AS (
        SELECT {sql.mood('rating')} AS rated_mood, {sql.mood('sentiment')} AS scored_mood, rating
        FROM {sql.with_scores('rated_posts')} WHERE text IS NOT NULL)
    SELECT rated_mood, scored_mood, count(rating) AS ratings,
        count(rating) / nullif(sum(count(rating)) OVER (PARTITION BY rated_mood), 0) AS share
    FROM (FROM moods a(rated_mood), moods b(scored_mood))
    LEFT JOIN judged USING (rated_mood, scored_mood) GROUP BY rated_mood, scored_mood"""


def rating_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a stratified sample of ten posts per state and mood for manual score review."""
    capture = Capture(spark, data_dir)
    return lexicon_review.rating_sample(capture.texts("posts"), capture.scorer())
