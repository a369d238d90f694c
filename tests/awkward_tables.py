"""Small input tables full of edge cases, each skewed by one hot key.

All data is synthetic, and the JSON and CSV include intentionally malformed records.
"""

import json
import random
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from moodwire.sources.tables import ARTICLE_COLUMNS, SCHEMAS

# Generated timestamps span the start of daylight saving time in the test session's time zone.
START = datetime(2025, 3, 8, 22)

LEXICON = [
    ("good", "word", 2.0),
    ("bad", "word", -2.0),
    ("fine", "word", 0.1),
    ("poor", "word", -0.3),
    ("okay", "word", 0.2),
    ("flat", "word", 0.0),
    ("café", "word", 1.5),
    ("very", "booster", 0.293),
    ("barely", "booster", -0.293),
    ("not", "negator", -0.74),
    ("isn't", "negator", -0.74),
    ("isnt", "negator", -0.74),
]
TOPIC_KEYWORDS = [
    ("Chip", "chips"),
    ("chip", "chips"),
    ("chipset", "chips"),
    ("C++", "software"),
    ("a.b", "software"),
    ("CAFÉ", "leisure"),
    ("good film", "leisure"),
    ("chip", "food"),
    ("", "nothing"),
    ("zeppelin", "airships"),
]
WORDS = (
    "good GOOD (good) good!! bad BAD bad, fine poor okay flat very barely not isn't but BUT "
    "café CAFÉ film film the the chip chipset C++ axb Biotechnology TECHNOLOGY don't 4k ... ! "
    'http https://x.example/good httpd state-of-the-art 日本語 😀 "quoted" back\\slash'
).split()
SEPARATORS = [" "] * 8 + ["  ", "\t", "\n", "\xa0", "　", " "]
TITLES = ["Alpha"] * 6 + [
    " Alpha\xa0",
    "ALPHA",
    "Beta",
    "Beta\t",
    "Éclat",
    "𝔊amma",
    "ｚeta",
    'Q"t',
    "",
    " ",
]
SOURCES = ["Wire"] * 5 + ["wire", "Wire ", "", "unknown", None]
INVALID_JSON_OBJECTS = [
    None,
    "",
    " ",
    "null",
    "[1, 2]",
    '[{"id": "a"}]',
    "5",
    '"text"',
    "not json",
    "{'id': 'a'}",
]
INVALID_TIMESTAMPS = [
    None,
    "",
    "junk",
    "2025",
    "10:15",
    "2025-02-30T10:15:00",
    "05/03/2025 10:15",
    "1741000000",
]


def build(seed: int = 7) -> dict[str, list[tuple]]:
    generator = _TableGenerator(seed)
    scored_rows = [generator.scored(seq) for seq in generator.ids(160)]
    return {
        "trailer_comments": [
            generator.comment(comment_id) for comment_id in generator.ids(300)
        ],
        "comment_lines": [
            (n, f"export {n // 7 % 3}.csv", generator.line())
            for n in generator.ids(300)
        ],
        "feed_responses": [
            generator.response(poll_id) for poll_id in generator.ids(50)
        ],
        "feed_payloads": [generator.payload(poll_id) for poll_id in generator.ids(50)],
        "raw_articles": [(seq, *generator.article()) for seq in generator.ids(150)],
        "raw_messages": [generator.message(seq, False) for seq in generator.ids(150)],
        "scored_articles": scored_rows + scored_rows[::5] + [scored_rows[-3]] * 60,
        "scored_messages": [generator.message(seq, True) for seq in generator.ids(150)],
        "sentiment_lexicon": LEXICON,
        "topic_keywords": TOPIC_KEYWORDS,
    }


def as_arrow(spark: SparkSession, ddl: str, rows: Iterable[tuple]) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def write(
    spark: SparkSession, tables: Mapping[str, list[tuple]], output_dir: Path
) -> str:
    for name, rows in tables.items():
        shuffled = random.Random(0).sample(rows, len(rows))
        pq.write_table(
            as_arrow(spark, SCHEMAS[name], shuffled), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


class _TableGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def ids(self, count: int) -> list[int]:
        return [-(2**62), *sorted(self.random.sample(range(-50, 5000), count)), 2**62]

    def text(self) -> str | None:
        num_words = self.pick([0, 1, 2, 4, 6, 9, 40])
        text = "".join(
            self.pick(WORDS) + self.pick(SEPARATORS) for _ in range(num_words)
        )
        return self.pick([text] * 9 + [None])

    def instant(self) -> datetime:
        hours = self.pick([0, 1, 2, 2, 4, 9, 26, 26, 27, 50, 98, 220])
        seconds = self.pick(
            [0, 0, 59.999999, 60, 300, 1800, 1800.000001, self.random.randrange(3600)]
        )
        return START + timedelta(hours=hours, seconds=seconds)

    def time_text(self) -> str | None:
        timestamp = self.instant()
        with_offset = (timestamp + timedelta(hours=2)).isoformat() + "+02:00"
        iso_variants = [timestamp.isoformat(), timestamp.isoformat() + "Z", with_offset]
        return self.pick(iso_variants * 3 + [self.pick(INVALID_TIMESTAMPS)])

    def url(self) -> str | None:
        random_url = f"https://x.example/{self.random.randrange(90)}"
        return self.pick(
            [random_url] * 6
            + ["https://x.example/hot"] * 3
            + [random_url.upper(), "", None]
        )

    def article(self) -> tuple:
        return (
            self.url(),
            self.text(),
            self.text(),
            self.pick(SOURCES),
            self.time_text(),
        )

    def scored(self, seq: int) -> tuple:
        score = self.pick(
            [0.0, 0.0, 0.05, -0.05, 0.0499, -0.1, 0.25, -0.5, -0.5, 1.0, -1.0, 0.3612]
        )
        label = (
            "positive" if score >= 0.05 else "negative" if score <= -0.05 else "neutral"
        )
        return seq, *self.article(), self.pick([label] * 9 + ["neutral"]), score

    def comment(self, comment_id: int) -> tuple:
        title = self.pick([*TITLES, None, f"Rare {self.random.randrange(12)}"])
        video_id = self.pick([f"v{self.random.randrange(200)}"] * 3 + ["v1", "", None])
        posted_at = self.pick([self.instant()] * 9 + [None])
        label = self.pick([1, 1, 0, 0, -1, -1, 2, None])
        return comment_id, video_id, title, posted_at, self.text(), self.text(), label

    def line(self) -> str:
        def quote_field(text: str) -> str:
            return '"' + text.replace('"', '""') + '"'

        text = (self.text() or "").replace("\n", "\r")
        title = self.pick(
            [*TITLES, quote_field("A, b"), '"Al"pha', "Al\rpha", '\r"x,y"']
        )
        label = self.pick(
            [
                "1",
                "0",
                "-1",
                " 1",
                "01",
                "-0",
                '"1"',
                "+1",
                "1.0",
                "2",
                "",
                "9" * 30,
                "-\r1",
            ]
        )
        fields = [
            "v1",
            title,
            self.time_text() or "",
            self.pick([text, quote_field(text)]),
            quote_field(text),
            label,
        ]
        full_line = ",".join(fields)
        prefix = full_line[: self.random.randrange(len(full_line))]
        suffix = full_line[len(prefix) :]
        edge_cases = [
            "",
            "\r",
            ",",
            '"',
            "video_id,x",
            '"video_id",a,b,c,d,1',
            "lonely",
            prefix,
            prefix,
            suffix,
        ]
        return self.pick([full_line] * 14 + edge_cases) + self.pick(["", "", "\r"])

    def feed_article(self) -> dict | None:
        article = {
            "url": self.url(),
            "title": self.text(),
            "description": self.text(),
            "source": self.pick([{"name": self.pick(SOURCES)}] * 5 + [None]),
            "published_at": self.time_text(),
            "language": self.pick(["en"] * 5 + ["EN", "de", None]),
        }
        return self.pick([article] * 12 + [None, dict.fromkeys(article)])

    def response(self, poll_id: int) -> tuple:
        articles = [self.feed_article() for _ in range(self.pick([0, 1, 6, 12]))]
        status = self.pick(["ok"] * 8 + ["error", "error", "OK", None])
        message = self.pick([None, "limit", "Limit", "unknown", ""])
        return (
            poll_id,
            self.instant(),
            status,
            message,
            self.pick([articles] * 9 + [None]),
        )

    def payload(self, poll_id: int) -> tuple:
        _, fetched_at, status, message, articles = self.response(poll_id)
        if articles:
            invalid_articles = [
                5,
                {"url": self.url(), "title": 7, "source": "Wire"},
                {},
            ]
            articles = self.pick(
                [articles] * 4
                + [[self.pick(invalid_articles), *articles], {"url": "a"}, "none"]
            )
        return (
            poll_id,
            fetched_at,
            self.damaged({"status": status, "message": message, "articles": articles}),
        )

    def message(self, seq: int, include_sentiment: bool) -> tuple:
        fields = dict(zip(ARTICLE_COLUMNS, self.article()))
        fields["title"] = self.pick([fields["title"]] * 12 + [42, True])
        if include_sentiment:
            fields["sentiment"] = self.pick(
                ["positive", "negative", "neutral", "Mixed", "", None]
            )
            fields["sentiment_score"] = self.pick(
                [0.0625, 0.0005, -0.0002, -0.0, 0.3615, 1, "0.5", None]
            )
        text = self.damaged(fields)
        value = self.pick([text and text.encode()] * 30 + [b'{"title": "\xff"}'])
        return seq, self.instant().replace(day=self.pick([8, 9, 12])), value

    def damaged(self, fields: dict) -> str | None:
        sampled_fields = [
            item for item in fields.items() if self.random.random() > 0.05
        ]
        items = [*sampled_fields, ("meta", {"title": "good", "hops": [1]})]
        self.random.shuffle(items)
        text = json.dumps(
            dict(items),
            ensure_ascii=self.pick([True, False]),
            indent=self.pick([None, 1]),
        )
        malformed = [
            text[:-1],
            text[: len(text) // 2],
            text + " junk",
            text + text,
            self.pick(INVALID_JSON_OBJECTS),
        ]
        return self.pick([text] * 20 + [f" {text}\n", "{}"] + malformed)
