"""Equivalent DuckDB SQL for the queries on raw, unscored articles and messages."""

from moodwire.plans import shared_sql as sql

RAW_MESSAGE_DECODE = f"""
SELECT arrival_seq, id, title, text, source, timestamp, {sql.parse_iso_timestamp("timestamp")} AS event_time,
    CASE WHEN malformed THEN 'malformed' WHEN coalesce(title, '') = '' THEN 'no_title'
        WHEN event_time IS NULL THEN 'no_time' ELSE 'ok' END AS verdict
FROM ({sql.decoded_messages("raw_messages")})"""

HEADLINE_SCORES = f"""
SELECT arrival_seq, score::FLOAT AS sentiment_score, {sql.label("score")} AS sentiment
FROM ({sql.with_score("raw_articles", "title")})"""

HEADLINE_BODY_AGREEMENT = f"""
WITH complete AS (FROM raw_articles WHERE title <> '' AND text <> ''),
titles AS ({sql.with_score("complete", "title", "title_score")}),
scored AS (
    SELECT {sql.label("title_score")} AS title_sentiment, {sql.label("text_score")} AS text_sentiment,
        abs(title_score - text_score) AS gap
    FROM ({sql.with_score("titles", "text", "text_score")}))
SELECT title_sentiment, text_sentiment, count(*) AS article_count,
    count(*) / sum(count(*)) OVER (PARTITION BY title_sentiment) AS share, avg(gap) AS avg_gap
FROM scored GROUP BY title_sentiment, text_sentiment"""

LEXICON_COVERAGE_BY_SOURCE = f"""
WITH uses AS (SELECT arrival_seq, lower(unnest({sql.tokenize("title")})) AS token FROM raw_articles),
headlines AS (
    SELECT arrival_seq, count(*) AS tokens, count(*) FILTER (kind = 'word') AS known
    FROM uses LEFT JOIN sentiment_lexicon USING (token) GROUP BY arrival_seq)
SELECT coalesce(source, 'unknown') AS source, count(*) AS headline_count,
    coalesce(sum(tokens), 0)::BIGINT AS token_count, coalesce(sum(known), 0)::BIGINT AS known_count,
    count(*) FILTER (coalesce(known, 0) = 0) AS uncovered_count,
    count(*) FILTER (known > 0) / count(*) AS coverage
FROM raw_articles LEFT JOIN headlines USING (arrival_seq) GROUP BY 1"""

DAILY_SENTIMENT_DRIVERS = f"""
WITH weighed AS (
    SELECT event_date, if(valence > 0, 'positive', 'negative') AS polarity, token,
        count(*) AS occurrences, round(count(*) * abs(valence), 6) AS weight
    FROM (SELECT event_time::DATE AS event_date, unnest({sql.tokenize("lower(title)")}) AS token
          FROM ({sql.with_event_time("raw_articles")}))
    JOIN sentiment_lexicon USING (token)
    WHERE kind = 'word' AND valence <> 0 GROUP BY event_date, token, valence)
SELECT event_date, polarity,
    row_number() OVER (PARTITION BY event_date, polarity ORDER BY weight DESC, token)::INT AS place,
    token, occurrences, weight
FROM weighed QUALIFY place <= 10"""

LATE_ARRIVAL_REPORT = f"""
WITH arrivals AS (
    SELECT max(event_time) OVER (ORDER BY arrival_seq) - event_time AS lateness
    FROM ({sql.with_event_time("raw_articles")}))
SELECT allowed_minutes, (SELECT count(*) FROM arrivals) AS timed_count,
    (SELECT count(*) FROM arrivals WHERE lateness > to_minutes(allowed_minutes)) AS late_count,
    (SELECT avg((lateness > to_minutes(allowed_minutes))::INT) FROM arrivals) AS late_share
FROM (SELECT unnest([0, 1, 5, 10, 60, 1440]) AS allowed_minutes)"""
