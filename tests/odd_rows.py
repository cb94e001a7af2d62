"""Edge-case test tables. All data, including the malformed JSON, is synthetic."""

import json
from random import Random

from tests.builders import (
    ABSENT,
    WORD_LIST,
    at,
    add_row_ids,
    make_place,
    make_post,
    make_post_json,
    make_status_json,
)

WORDS = (
    "good GOOD bad fine grim meh w00t twice not at all so-so so Loud café padded huh HUH? huhh "
    'texas #Texas america American obama good_day it\'s \U0001f335 \u212a "quoted" back\\slash '
    "rain sun wind tab\tbed line\nbreak"
).split(" ")
TAGS = ["a", "A", "b", "c", "d", "e", "É", "é", " a", "", "\U0001f335", "ｚ"]
STATES = ["TX", "TX", "TX", "tx", "TX ", "", "CA", "Île"]
PLACE_NAMES = [
    "Lorn, TX",
    "Lorn , CA ",
    "Lorn, TX,",
    "Lorn, TX, US",
    "Lorn,",
    "lorn, TX",
    "Lorn",
]

MALFORMED_JSON = [
    "",
    " \t",
    "null",
    "7",
    '"text"',
    "[1]",
    "{}",
    '{"id":',
    "oops",
    "7 up",
    "[1]]",
]
EDGE_CASE_POSTS = [
    make_post_json(id=1),
    make_post_json(text=None),
    make_post_json(retweet="false"),
    make_post_json(hashtags=["a", None]),
    make_post_json(hashtags=[1]),
    make_post_json(hashtags="a"),
    make_post_json(city=ABSENT, stateCode=ABSENT, statecode="TX"),
    make_post_json(id="", text=""),
    make_post_json(id="extra", sentiment="9", via={"id": 3}),
    f"  {make_post_json(id='padded', hashtags=['b', '', 'b', 'B'])} ",
    f"[{make_post_json()}]",
]
EDGE_CASE_PAYLOADS = [
    None,
    make_status_json(id=2**63 - 1),
    make_status_json(id=2**63),
    make_status_json(id=-5),
    make_status_json(id=1.0),
    make_status_json(id="12"),
    make_status_json(id=ABSENT, id_str="13"),
    make_status_json(id=14, id_str=14),
    make_status_json(id=15, text=None),
    make_status_json(id=16, retweeted="false"),
    make_status_json(id=17, place={}),
    make_status_json(id=18, place="Lorn"),
    make_status_json(
        id=19, place=make_place(name=ABSENT, full_name=", TX", country=None)
    ),
    make_status_json(
        id=20,
        entities={"hashtags": [{"text": 5}, {"text": ""}, "x", {"text": "a"}, None]},
    ),
    make_status_json(id=21, entities={"hashtags": {"text": "a"}}, user="nobody"),
    make_status_json(id=22, retweeted_status=None, timestamp_ms=1710028800000),
    make_status_json(id=23, retweeted_status=False, timestamp_ms="99999999999999"),
    make_status_json(id=24, timestamp_ms="9999999999999", in_reply_to_status_id="3"),
    make_status_json(id=101, in_reply_to_status_id=101),
    make_status_json(id=102, in_reply_to_status_id=103),
    make_status_json(id=103, in_reply_to_status_id=102),
    make_status_json(id=104, in_reply_to_status_id=103),
    make_status_json(id=105) + " trailing",
    json.dumps({"delete": {"status": {"id_str": "3"}}}),
    json.dumps({"delete": {"status": {"id_str": "3"}}}),
    json.dumps({"delete": {"status": {"id_str": 4}}}),
    json.dumps({"delete": 1, "limit": {"track": 5}}),
    json.dumps({"warning": {}}),
]
EDGE_CASE_LEXICON_LINES = [
    "",
    "# a comment",
    "good\t-2",
    "good\t+4",
    "rain\t-02\tslang",
    "\t5",
    "sun\t5",
    "sun\t5",
    "wind\t2.5",
    "wind\t 2",
    "wind\t3\r",
    "wind\t\t4",
    "wind\t2147483648",
    "Huge\t2147483647",
    '"bad\t-9',
]


def generate_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate rows for every capture table, using low-cardinality IDs and timestamps to force collisions."""
    rng = Random(seed)
    choice = rng.choice

    def random_text() -> str:
        return " ".join(rng.choices(WORDS, k=choice([0, 1, 3, 8, 20])))

    def random_tags() -> list[str]:
        return rng.choices(TAGS, k=choice([0, 1, 2, 4]))

    def random_timestamp():
        minutes = choice([0, 0, 30, 60, 360, 390, 720, 1440, 1441, 7 * 1440, 9 * 1440])
        return at(minutes=minutes, seconds=choice([0, 0, 0, 0.000001, 9, 10]))

    def random_post_json() -> str:
        fields = dict(
            hashtags=random_tags(),
            retweet=choice([False, True]),
            stateCode=choice(STATES),
        )
        return make_post_json(str(rng.randrange(40)), random_text(), **fields)

    def random_delivery() -> tuple:
        received_at = random_timestamp()
        event_time_ms = int(received_at.timestamp() * 1000) - choice(
            [0, -5, 70, 3_600_000, 3_600_001]
        )
        place = make_place(
            full_name=choice(PLACE_NAMES), country_code=choice(["US", "US", "UM", ""])
        )
        return received_at, make_status_json(
            rng.randrange(60),
            random_text(),
            place=choice([place, place, place, make_place(place_type="admin"), None]),
            entities={"hashtags": [{"text": tag} for tag in random_tags()]},
            retweeted_status=choice(
                [ABSENT, ABSENT, ABSENT, {"id": rng.randrange(20)}]
            ),
            in_reply_to_status_id=choice([None, 3, rng.randrange(70)]),
            timestamp_ms=str(event_time_ms),
            user={"id": rng.randrange(25)},
        )

    def random_post_row(id: int) -> tuple:
        return make_post(
            id,
            choice([random_text(), random_text(), random_text(), random_text(), None]),
            hashtags=choice(
                [random_tags(), random_tags(), [*random_tags(), None], None]
            ),
            retweet=choice([False, False, True]),
            country_code=choice(["US", "United States", "united states", ""]),
            state_code=choice(STATES),
            city=choice(["Lorn", "Vale", "Oak", " ", ""]),
            batch_time=random_timestamp(),
        )

    def generate_json_lines(count: int) -> list[str]:
        return [
            *(random_post_json() for _ in range(count)),
            *EDGE_CASE_POSTS,
            *MALFORMED_JSON,
        ]

    posts = [
        random_post_row(choice([7, rng.randrange(150), rng.randrange(150)]))
        for _ in range(240)
    ]
    deliveries = [random_delivery() for _ in range(200)]
    deliveries += [
        (random_timestamp(), payload) for payload in EDGE_CASE_PAYLOADS + MALFORMED_JSON
    ]
    archive = [
        (random_timestamp().replace(microsecond=0), "part-0", value)
        for value in generate_json_lines(90)
    ]
    values = [*generate_json_lines(70), *[None] * 8]
    offsets = rng.sample(
        [*range(100), *range(2**14 - 9, 2**14 + 9), 2**36, 2**50], len(values)
    )
    messages = [
        (
            choice([0, 0, 0, 5]),
            offset,
            random_timestamp(),
            choice([None, *map(str, range(25))]),
            value,
        )
        for offset, value in zip(offsets, values)
    ]
    documents = [random_post_row(id)[:-1] for id in range(0, 90, 3)] + [
        ("bare", *[None] * 6)
    ]
    ratings = [
        (choice([random_text(), random_text(), None]), choice([-5, -1, 0, 2, None]))
        for _ in range(120)
    ]
    terms = [
        *(("home", keyword) for keyword in ("Texas", "texas", "america", "#texas")),
        *(
            ("Home", keyword)
            for keyword in ("texas", "rain", "sun ", "not good", "\u212a")
        ),
        *(("draft", keyword) for keyword in (None, "", "unheard")),
    ]
    return {
        "posts": posts + posts[:20],
        "raw_statuses": add_row_ids(deliveries + deliveries[:20]),
        "archive_lines": archive + archive[::7],
        "topic_messages": messages + messages[::7],
        "index_docs": documents,
        "rated_posts": add_row_ids(ratings),
        "lexicon": add_row_ids([*WORD_LIST, ("", 1), ("odd\t5", 1)], step=10)[::-1],
        "lexicon_lines": add_row_ids(zip(EDGE_CASE_LEXICON_LINES), step=3)[::-1],
        "track_terms": terms,
    }
