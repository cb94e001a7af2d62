"""DuckDB SQL expressions and subqueries shared across plans."""

POST_COLUMNS = "id, text, hashtags, retweet, country_code, state_code, city"
TOTALS = "count(*) AS posts, sum(sentiment)::BIGINT AS sentiment, sum(passion)::BIGINT AS passion"
MEANS = "sum(sentiment) / count(*) AS sentiment_score, sum(passion) / count(*) AS passion_score"


def words(text_expr: str = "text") -> str:
    """Return SQL that tokenizes text into a list of lowercase words."""
    return f"regexp_extract_all(lower(coalesce({text_expr}, '')), '[a-z0-9_]+')"


def mood(score_expr: str) -> str:
    """Return SQL that labels a score as negative, neutral or positive."""
    return f"['negative', 'neutral', 'positive'][sign({score_expr}) + 2]"


def array_distinct(array_expr: str) -> str:
    """Return SQL that removes nulls and duplicates from a list, keeping first-seen order."""
    is_first = f"lambda s, i: s IS NOT NULL AND list_position({array_expr}, s) = i"
    return f"coalesce(list_filter({array_expr}, {is_first}), [])"


def floor_time(timestamp_expr: str, seconds: int) -> str:
    """Return SQL that rounds a timestamp down to a multiple of ``seconds``."""
    return f"to_timestamp(floor(epoch({timestamp_expr}) / {seconds}) * {seconds})"


def utc_date(timestamp_expr: str) -> str:
    """Return SQL that converts a timestamp to its UTC date."""
    return f"({timestamp_expr} AT TIME ZONE 'UTC')::DATE"


def string_at(path: str) -> str:
    """Return SQL that extracts the string at ``path`` from the JSON column ``doc``."""
    return (
        f"CASE WHEN json_type(doc, '$.{path}') = 'VARCHAR' THEN doc ->> '$.{path}' END"
    )


def integer_at(path: str) -> str:
    """Return SQL that extracts the 64-bit integer at ``path`` from the JSON column ``doc``."""
    is_integer = f"json_type(doc, '$.{path}') IN ('BIGINT', 'UBIGINT')"
    return f"CASE WHEN {is_integer} THEN TRY_CAST(doc ->> '$.{path}' AS BIGINT) END"


def boolean_at(path: str) -> str:
    """Return SQL that extracts the boolean at ``path`` from the JSON column ``doc``."""
    value = f"(doc ->> '$.{path}') = 'true'"
    return f"CASE WHEN json_type(doc, '$.{path}') = 'BOOLEAN' THEN {value} END"


def parse_json(table: str, column: str) -> str:
    """Return a subquery that exposes a JSON column as ``doc``, or null if it is malformed."""
    return f"(SELECT *, CASE WHEN json_valid({column}) THEN {column} END AS doc FROM {table})"


def extract_post_fields(table: str, column: str) -> str:
    """Return a subquery that extracts post fields from JSON, with null for type mismatches."""
    return f"""(
        SELECT *, {string_at('id')} AS id, {string_at('text')} AS text,
            CASE WHEN json_type(doc, '$.hashtags') = 'ARRAY'
                AND list_has_all(['VARCHAR'], json_type(doc, '$.hashtags[*]'))
                THEN {array_distinct("(doc ->> '$.hashtags[*]')")} END AS hashtags,
            {boolean_at('retweet')} AS retweet, {string_at('countryCode')} AS country_code,
            {string_at('stateCode')} AS state_code, {string_at('city')} AS city
        FROM {parse_json(table, column)})"""


def valid_posts(table: str, column: str) -> str:
    """Return a subquery of the :func:`extract_post_fields` rows with no null post fields."""
    is_complete = " AND ".join(
        f"{name} IS NOT NULL" for name in POST_COLUMNS.split(", ")
    )
    return f"(FROM {extract_post_fields(table, column)} WHERE {is_complete})"


def resolve_entries(lexicon: str = "lexicon") -> str:
    """Return a subquery that deduplicates the lexicon, keeping the last score for each word."""
    return (
        f"(SELECT word, arg_max(score, line_no) AS score FROM {lexicon} GROUP BY word)"
    )


def with_scores(table: str, lexicon: str = "lexicon") -> str:
    """Return a subquery that adds the sentiment and passion of each row's text."""
    return f"""(
        WITH texts AS MATERIALIZED (FROM {table})
        SELECT texts.*, coalesce(plus, 0)::BIGINT AS sentiment, coalesce(size, 0)::BIGINT AS passion
        FROM texts LEFT JOIN (
            SELECT text, sum(score) AS plus, sum(abs(score::BIGINT)) AS size
            FROM (SELECT text, unnest({words()}) AS word FROM (SELECT DISTINCT text FROM texts))
            JOIN {resolve_entries(lexicon)} USING (word) GROUP BY text) USING (text))"""


def pooled(table: str, pool: str = "id") -> str:
    """Return a subquery that joins each row to the total sentiment of its ``pool`` group.

    Groups with no lexicon match are dropped.
    """
    return f"""(
        WITH members AS MATERIALIZED (FROM {table})
        FROM members JOIN (
            SELECT {pool}, sum(score)::BIGINT AS sentiment
            FROM (SELECT {pool}, unnest({words()}) AS word FROM members)
            JOIN lexicon USING (word) GROUP BY ALL) USING ({pool}))"""


def explode_hashtags(table: str) -> str:
    """Return a subquery that explodes each row's distinct, non-empty, lowercased hashtags."""
    normalized_tags = "list_distinct(list_transform(hashtags, lambda h: lower(h)))"
    return f"(FROM (SELECT *, unnest({normalized_tags}) AS tag FROM {table}) WHERE tag <> '')"


def match_tracks(table: str) -> str:
    """Return a subquery that joins each row to its matching tracks, with the matched keywords."""
    return f"""(
        SELECT *, list_sort(list_intersect(own_words, terms)) AS keywords
        FROM (SELECT *, {words()} AS own_words FROM {table})
        JOIN (SELECT track_name, list(lower(keyword)) AS terms FROM track_terms GROUP BY ALL)
        ON list_has_any(own_words, terms))"""


def rankings(table: str, is_pooled: bool) -> str:
    """Return a query that computes the five report rankings from a table of posts."""
    sentiment_table = pooled("ranked_posts") if is_pooled else "own_scores"
    return f"""
        WITH ranked_posts AS MATERIALIZED (SELECT id, text, state_code FROM {table}),
        own_scores AS {with_scores('ranked_posts')},
        states AS (SELECT state_code, {MEANS} FROM own_scores GROUP BY state_code),
        entrants(section, item, text, score) AS (
            SELECT 'states_by_passion', state_code, NULL, passion_score FROM states
            UNION ALL SELECT 'states_by_sentiment', state_code, NULL, sentiment_score FROM states
            UNION ALL SELECT 'top_passionate', id, text, passion FROM own_scores
            UNION ALL SELECT 'top_positive', id, text, sentiment FROM {sentiment_table}
            UNION ALL SELECT 'top_negative', id, text, sentiment FROM {sentiment_table})
        SELECT section, row_number() OVER (PARTITION BY section ORDER BY
                if(section = 'top_negative', score, -score), item, text NULLS LAST)::INT AS rank_no,
            item, text, score
        FROM entrants QUALIFY rank_no <= if(section LIKE 'states%', 55, 5)"""


SCORED_POSTS = with_scores("posts")
ARCHIVED_POSTS = valid_posts("archive_lines", "line")
TOPIC_POSTS = valid_posts("topic_messages", "msg_value")

PROPOSED_LINES = """(
    SELECT line_no, split_part(line, chr(9), 1) AS word, split_part(line, chr(9), 2) AS field,
        CASE WHEN regexp_full_match(field, '[+-]?[0-9]+') THEN TRY_CAST(field AS INT) END AS score
    FROM lexicon_lines)"""
PROPOSED_ENTRIES = f"(FROM {PROPOSED_LINES} WHERE score IS NOT NULL)"

PAYLOADS = rf"""(
    SELECT *, if(is_city, parts[1], '') AS city, if(is_city, parts[2], '') AS state_code
    FROM (
        SELECT *, len(parts) = 2 AND parts[1] = coalesce(place_name, '') AND place_type = 'city'
            AS is_city
        FROM (
            SELECT *, {integer_at('id')} AS status_id, {string_at('text')} AS text,
                {integer_at('in_reply_to_status_id')} AS reply_to,
                coalesce(json_type(doc, '$.retweeted_status') <> 'NULL', false) AS has_original,
                coalesce(json_type(doc, '$.place') = 'OBJECT', false) AS has_place,
                {string_at('place.place_type')} AS place_type,
                {string_at('place.name')} AS place_name,
                {string_at('place.full_name')} AS full_name,
                regexp_split_to_array(
                    regexp_replace(full_name, '([\s\v]*,[\s\v]*)+$', ''), '[\s\v]*,[\s\v]*'
                ) AS parts,
                list_transform(
                    list_filter(
                        json_extract(doc, '$.entities.hashtags[*].text'),
                        lambda h: json_type(h) = 'VARCHAR'),
                    lambda h: h ->> '$') AS hashtag_texts
            FROM {parse_json('raw_statuses', 'payload')})))"""
STATUSES = f"(FROM {PAYLOADS} WHERE status_id IS NOT NULL AND text IS NOT NULL)"
FEED_POSTS = f"""(
    SELECT delivery_id, received_at, status_id::VARCHAR AS id, text,
        {array_distinct('hashtag_texts')} AS hashtags, has_original AS retweet,
        coalesce({string_at('place.country')}, '') AS country_code, state_code, city,
        {string_at('timestamp_ms')} AS written_ms
    FROM {STATUSES} WHERE has_place)"""

IS_TRACKED = f"list_has_any({words()}, ['merica', 'america', 'obama', 'texas'])"
TRACKED_ORIGINAL_POSTS = f"(FROM {FEED_POSTS} WHERE NOT retweet AND {IS_TRACKED})"
