"""Schemas of the records that pass between jobs, as DDL strings."""

POST = (
    "id string, text string, hashtags array<string>, retweet boolean, "
    "country_code string, state_code string, city string"
)
POST_COLUMNS = (
    "id",
    "text",
    "hashtags",
    "retweet",
    "country_code",
    "state_code",
    "city",
)

# Maps each post column to its JSON field name, in serialization order.
POST_JSON_FIELDS = {
    "id": "id",
    "text": "text",
    "hashtags": "hashtags",
    "retweet": "retweet",
    "country_code": "countryCode",
    "state_code": "stateCode",
    "city": "city",
}

DELIVERY = "delivery_id bigint, received_at timestamp, payload string"
MESSAGE = "partition_no bigint, msg_offset bigint, sent_at timestamp, msg_key string, msg_value string"
ARCHIVE_LINE = "batch_time timestamp, file_name string, line string"
LEXICON_ENTRY = "line_no bigint, word string, score int"
LEXICON_LINE = "line_no bigint, line string"
RATED_POST = "rating_id bigint, text string, rating int"
TRACK_TERM = "track_name string, keyword string"
REPORT = "section string, rank_no int, item string, text string, score double"
STATE_TOTALS = "state_code string, posts bigint, sentiment bigint, passion bigint"
