"""Transform news feed responses into cleaned articles, deduplicated by URL.

A *sighting* is one occurrence of an article in a successful response. Pages overlap, so a URL can
appear several times; sightings are ordered by ``poll_id`` and then by position in the list.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodwire.functions.evaluation import with_column_evaluated_once
from moodwire.functions.json_codec import parse_object
from moodwire.functions.text import clean_text, or_unknown
from moodwire.functions.times import format_time, parse_time
from moodwire.operators.matching import KeywordMatcher
from moodwire.operators.ranking import top_rows_per_group
from moodwire.sources.tables import feed_article_schema

SIGHTING_ORDER = ("poll_id", "article_pos")

# Default search parameters for polling the feed.
DEFAULT_KEYWORD = "technology"
DEFAULT_LANGUAGE = "en"
PAGE_SIZE = 20


@dataclass(frozen=True)
class Search:
    """Ingestion filter that selects sightings by case-insensitive keyword and by language.

    Both criteria are optional.
    """

    keyword: str | None = None
    language: str | None = None

    @property
    def fields(self) -> list[str]:
        """The article fields that the filter reads."""
        return ["title", "description"] * bool(self.keyword) + ["language"] * bool(
            self.language
        )

    def matches(self) -> Column:
        """Return whether a sighting matches the filter."""
        predicate = F.col("language") == self.language if self.language else F.lit(True)
        if self.keyword:
            predicate &= _contains_keyword("title", self.keyword) | _contains_keyword(
                "description", self.keyword
            )
        return predicate

    def select(self, sightings: DataFrame) -> DataFrame:
        return sightings.filter(self.matches())


def _contains_keyword(field: str, keyword: str) -> Column:
    return F.lower(field).contains(keyword.lower())


def is_successful() -> Column:
    """Return whether a response's status is exactly ``ok``. Never null."""
    return F.col("status").eqNullSafe("ok")


def decode_payloads(payloads: DataFrame, *article_fields: str) -> DataFrame:
    """Parse each JSON ``body``, adding ``status``, ``message``, ``articles`` and ``outcome``.

    The outcome is ``ok``, ``error`` or, if the body is not a JSON object, ``unreadable``.
    """
    article_schema = feed_article_schema(*article_fields)
    body = F.col("body")
    response_schema = (
        f"status string, message string, articles array<struct<{article_schema}>>"
    )
    decoded = with_column_evaluated_once(
        payloads, "response", parse_object(body, response_schema)
    )
    # A single non-object entry nulls the whole typed array. Only then fall back to parsing each entry.
    fallback_articles = F.transform(
        parse_object(body, "articles array<string>").articles,
        lambda entry: F.when(
            entry.isNotNull(),
            F.coalesce(
                parse_object(entry, article_schema),
                parse_object(F.lit("{}"), article_schema),
            ),
        ),
    )
    response = F.col("response")
    outcome = (
        F.when(response.isNull(), "unreadable")
        .when(response.status == "ok", "ok")
        .otherwise("error")
    )
    articles = F.coalesce(
        response.articles, F.when(response.status == "ok", fallback_articles)
    )
    return decoded.select(
        *payloads.columns,
        outcome.alias("outcome"),
        response.status.alias("status"),
        response.message.alias("message"),
        articles.alias("articles"),
    )


def extract_sightings(responses: DataFrame) -> DataFrame:
    """Explode responses into one row per sighting, with the article fields in their schema.

    The URL becomes ``id``, empty if missing. A missing source defaults to ``unknown``.
    """
    return (
        responses.filter(F.col("status") == "ok")
        .select(
            "poll_id",
            "fetched_at",
            F.posexplode("articles").alias("article_pos", "article"),
        )
        .filter(F.col("article").isNotNull())
        .select(*SIGHTING_ORDER, "fetched_at", *_article_columns(responses))
    )


def extract_sightings_and_failures(responses: DataFrame, search: Search) -> DataFrame:
    """Extract the sightings matching ``search`` and one row per failed response in a single pass.

    All rows keep their decoded response's columns; ``outcome`` distinguishes sightings from failures.
    """
    exploded_articles = F.posexplode_outer(
        F.when(is_successful(), F.col("articles"))
    ).alias("article_pos", "article")
    return (
        responses.select("*", exploded_articles)
        .select("*", *_article_columns(responses))
        .filter(~is_successful() | F.col("article").isNotNull() & search.matches())
        .drop("articles", "article")
    )


def _article_columns(responses: DataFrame) -> list[Column]:
    article = F.col("article")
    converted = {
        "url": F.coalesce(article.url, F.lit("")).alias("id"),
        "source": or_unknown(article.source["name"]).alias("source"),
        "published_at": parse_time(article.published_at).alias("published_at"),
    }
    fields = responses.schema["articles"].dataType.elementType.names
    return [converted.get(name, article[name].alias(name)) for name in fields]


def earliest(columns: list[str]) -> Column:
    """Return an aggregate expression that selects the first sighting's ``columns`` as a struct."""
    value_cols = [name for name in columns if name not in (*SIGHTING_ORDER, "id")]
    return F.min(F.struct(*SIGHTING_ORDER, *value_cols))


def get_first_sightings(sightings: DataFrame) -> DataFrame:
    """Deduplicate by ``id``, keeping the first sighting. Map-side aggregation avoids skew from hot URLs."""
    return (
        sightings.groupBy("id")
        .agg(earliest(sightings.columns).alias("first"))
        .select("id", "first.*")
    )


def to_articles(sightings: DataFrame) -> DataFrame:
    """Convert sightings to articles with a cleaned ``title`` and ``text`` and an ingestion ``timestamp``."""
    return (
        with_column_evaluated_once(sightings, "title", clean_text(F.col("title")))
        .withColumn("text", clean_text(F.col("description")))
        .withColumn("timestamp", format_time(F.col("fetched_at")))
        .drop("description")
    )


def drop_empty_headlines(articles: DataFrame) -> DataFrame:
    """Drop articles whose cleaned title is empty.

    This runs after deduplication, so a URL whose first sighting has an empty title is dropped entirely.
    """
    return articles.filter(F.col("title") != "")


def filter_by_keyword(
    sightings: DataFrame,
    keyword: str = DEFAULT_KEYWORD,
    language: str = DEFAULT_LANGUAGE,
) -> DataFrame:
    """Filter sightings by language and keyword, recording which fields matched in ``matched_in``."""
    in_title = _contains_keyword("title", keyword)
    in_description = _contains_keyword("description", keyword)
    matched_in = F.when(
        in_title, F.when(in_description, "both").otherwise("title")
    ).when(in_description, "description")
    matched = with_column_evaluated_once(
        sightings.filter(F.col("language") == language), "matched_in", matched_in
    )
    return matched.filter(F.col("matched_in").isNotNull())


def latest_per_keyword(
    sightings: DataFrame,
    keywords: DataFrame,
    language: str = DEFAULT_LANGUAGE,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Return the ``page_size`` most recently published articles that mention each keyword."""
    candidates = get_first_sightings(sightings).filter(
        (F.col("language") == language) & F.col("published_at").isNotNull()
    )
    matches = KeywordMatcher(keywords, "keyword").tag(
        candidates, ["title", "description"]
    )
    projected = matches.select(
        "keyword", "id", "title", "published_at", *SIGHTING_ORDER
    )
    order = [F.desc("published_at"), *SIGHTING_ORDER]
    return top_rows_per_group(projected, ["keyword"], page_size, order).select(
        "keyword", "place", "id", "title", "published_at"
    )
