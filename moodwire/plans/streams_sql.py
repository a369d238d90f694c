"""DuckDB batch queries equivalent to the final output of each streaming job."""

from moodwire.plans import shared_sql as sql

_INGESTED = sql.published_articles(f"({sql.DECODED_PAYLOADS})")
_SCORED_RAW_MESSAGES = f"""
    WITH decoded AS ({sql.decoded_messages("raw_messages")})
    SELECT *, {sql.label("score")} AS sentiment, score::FLOAT AS sentiment_score
    FROM ({sql.with_score("decoded", "title")})"""
_DASHBOARD_MESSAGES = f"""
    SELECT *, coalesce(given_sentiment, 'neutral') AS sentiment,
        row_number() OVER (ORDER BY arrival_seq DESC)::INT AS place
    FROM ({sql.decoded_messages("scored_messages")}) WHERE NOT malformed"""

FEED_INGEST_STREAM = f"SELECT id, title, text, source, timestamp FROM ({_INGESTED})"

EXPIRING_URL_DEDUP_STREAM = f"""
SELECT poll_id, article_pos, id, fetched_at, title FROM ({sql.article_occurrences()})
QUALIFY coalesce(
    fetched_at > lag(fetched_at) OVER (PARTITION BY id ORDER BY fetched_at, poll_id, article_pos)
        + INTERVAL 24 HOUR,
    true)"""

HEADLINE_SCORING_STREAM = f"""
SELECT arrival_seq, id, title, text, source, timestamp, sentiment, sentiment_score
FROM ({_SCORED_RAW_MESSAGES})"""

SCORED_TABLE_FILE_MERGE = f"SELECT *, {sql.parse_iso_timestamp('timestamp')}::DATE AS event_date FROM ({HEADLINE_SCORING_STREAM})"

ROLLING_RETENTION_STREAM = f"""
SELECT coalesce(strftime(event_time, '%Y-%m-%d'), 'undated') AS period, coalesce(source, 'unknown') AS source,
    sentiment, count(*) FILTER (event_time < today - 2) AS expired_count,
    count(*) - expired_count AS kept_count, avg(sentiment_score::DOUBLE) AS avg_score
FROM (
    SELECT *, {sql.parse_iso_timestamp("timestamp")} AS event_time, least(max(received_at::DATE) OVER (), current_date) AS today
    FROM ({_SCORED_RAW_MESSAGES}))
GROUP BY 1, 2, 3"""

SCORED_TABLE_REPAIR_STREAM = sql.restored_articles("(1::BIGINT << 40)")

SCORING_RESTART_RECOVERY = f"""
SELECT received_at::DATE AS received_date, sentiment, count(*) AS row_count, count(*) AS message_count
FROM ({_SCORED_RAW_MESSAGES}) GROUP BY ALL"""

SENTIMENT_TREND_STREAM = sql.sliding_trend(f"({_SCORED_RAW_MESSAGES})")

MICRO_BATCH_ROW_COUNTS = f"""
SELECT batch_date, (row_number() OVER (ORDER BY batch_date) - 1)::INT AS batch_no, count(*) AS row_count,
    count(*) FILTER (malformed) AS malformed_count, min(arrival_seq) AS first_seq,
    max(arrival_seq) AS last_seq
FROM (SELECT *, received_at::DATE AS batch_date FROM ({sql.decoded_messages("raw_messages")}))
GROUP BY batch_date"""

DASHBOARD_FEED_STREAM = f"""
WITH messages AS ({_DASHBOARD_MESSAGES})
SELECT 'labels' AS panel, row_number() OVER (ORDER BY sentiment)::INT AS place, sentiment,
    count(arrival_seq) AS article_count,
    count(arrival_seq) / nullif((SELECT count(*) FROM messages), 0) AS share,
    NULL AS title, NULL AS source, NULL AS score_text
FROM {sql.STANDARD_LABELS} FULL JOIN messages USING (sentiment) GROUP BY sentiment
UNION ALL
SELECT 'recent', place, sentiment, NULL, NULL, title[1:80], source, printf('%.3f', coalesce(given_score, 0))
FROM messages WHERE place <= 20"""

RECENT_ARTICLE_BUFFER_STREAM = f"""
SELECT place, arrival_seq, id, title, source, sentiment, given_score::FLOAT AS sentiment_score
FROM ({_DASHBOARD_MESSAGES}) WHERE place <= 50"""

FEED_TO_DASHBOARD_STREAM = f"""
WITH ingested AS ({_INGESTED}),
labelled AS (SELECT id, {sql.label("score")} AS sentiment FROM ({sql.with_score("ingested", "title")}))
SELECT sentiment, count(id) AS article_count, count(id) / nullif((SELECT count(*) FROM labelled), 0) AS share
FROM {sql.STANDARD_LABELS} LEFT JOIN labelled USING (sentiment) GROUP BY sentiment"""

TOP_HEADLINE_KEYWORDS_STREAM = f"""
SELECT row_number() OVER (ORDER BY count(*) DESC, word)::INT AS place, word, count(*) AS word_count
FROM (SELECT unnest({sql.words("title")}) AS word FROM raw_articles) GROUP BY word QUALIFY place <= 50"""

NEGATIVE_SPIKE_ALERTS_STREAM = f"""
WITH hours AS (
    SELECT date_trunc('hour', event_time) AS hour_start, count(*) AS article_count,
        count(*) FILTER (sentiment = 'negative') AS negative_count
    FROM ({sql.with_event_time("scored_articles")}) GROUP BY ALL)
SELECT h.hour_start, h.article_count, h.negative_count,
    sum(b.article_count)::BIGINT AS base_count, sum(b.negative_count)::BIGINT AS base_negative
FROM hours h JOIN hours b ON b.hour_start < h.hour_start AND b.hour_start >= h.hour_start - INTERVAL 24 HOUR
WHERE h.negative_count >= 3 GROUP BY h.hour_start, h.article_count, h.negative_count
HAVING 2 * h.negative_count * base_count > 3 * base_negative * h.article_count"""

SOURCE_MOOD_STREAM = """
WITH articles AS (
    SELECT *, last_value(sentiment) OVER (PARTITION BY source ORDER BY arrival_seq
        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS last_sentiment,
        row_number() OVER (PARTITION BY source ORDER BY arrival_seq DESC) AS age
    FROM (SELECT DISTINCT coalesce(source, 'unknown') AS source, arrival_seq, sentiment, sentiment_score
          FROM scored_articles))
SELECT source, count(*) AS article_count,
    list_reduce(list(sentiment_score::DOUBLE ORDER BY arrival_seq),
        lambda mood, score: 0.9 * mood + 0.1 * score) AS mood,
    max(arrival_seq) AS last_seq, last_sentiment,
    coalesce(min(age) FILTER (sentiment <> last_sentiment) - 1, count(*)) AS streak
FROM articles GROUP BY source, last_sentiment"""

TOPIC_SENTIMENT_TREND_STREAM = f"""
SELECT topic, date_trunc('hour', event_time) AS hour_start, count(*) AS article_count,
    count(*) FILTER (sentiment = 'positive') AS positive_count,
    count(*) FILTER (sentiment = 'negative') AS negative_count, avg(sentiment_score::DOUBLE) AS avg_score
FROM ({sql.with_event_time(f"({sql.TOPIC_MENTIONS})")}) GROUP BY ALL"""

TRAILER_TOTALS_UPSERT_STREAM = f"""
SELECT title AS video_title, count(*) AS comment_count,
    count(label) FILTER (len(fields) >= 6) AS labelled_count,
    coalesce(sum(label) FILTER (len(fields) >= 6), 0)::BIGINT AS label_sum,
    count(DISTINCT file_name) AS file_count
FROM ({sql.export_records()}) WHERE fields[1] <> 'video_id' AND title <> '' GROUP BY title"""

TRAILER_COMMENT_BURSTS_STREAM = f"""
WITH marked AS (
    SELECT *, posted_at > lag(posted_at) OVER (PARTITION BY video_title ORDER BY posted_at)
        + INTERVAL 30 MINUTE AS opens
    FROM ({sql.TITLED_COMMENTS}) WHERE posted_at IS NOT NULL)
SELECT video_title, min(posted_at) AS first_at, max(posted_at) AS last_at, count(*) AS comment_count,
    avg(sentiment) FILTER (sentiment IN (-1, 0, 1)) AS avg_sentiment
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY video_title ORDER BY posted_at) AS burst
    FROM marked)
GROUP BY video_title, burst"""

LIVE_SCORING_VIEW_STREAM = SENTIMENT_TREND_STREAM

_DEFAULT_SEARCH_FILTER = "language = 'en' AND (contains(lower(title), 'technology') OR contains(lower(description), 'technology'))"

KEYWORD_NEWS_TO_SQL_STREAM = f"""
WITH ingested AS ({sql.published_articles(f"({sql.DECODED_PAYLOADS})", _DEFAULT_SEARCH_FILTER)})
SELECT id, title, text, source, timestamp, {sql.label("score")} AS sentiment, score::FLOAT AS sentiment_score
FROM ({sql.with_score("ingested", "title")})"""

LIVE_CONSOLE_VIEWS_STREAM = f"""
WITH scored AS MATERIALIZED (SELECT *, received_at::DATE AS batch_date FROM ({_SCORED_RAW_MESSAGES})),
so_far AS (
    SELECT b.batch_date, timestamp, sentiment, sentiment_score
    FROM (SELECT DISTINCT batch_date FROM scored) b JOIN scored s ON s.batch_date <= b.batch_date)
SELECT batch_date, 'rows' AS view_name, row_number() OVER (PARTITION BY batch_date ORDER BY arrival_seq)::INT AS place,
    count(*) OVER (PARTITION BY batch_date) AS total_rows,
    arrival_seq, id, title, text, source, timestamp, sentiment, sentiment_score
FROM scored QUALIFY place <= 20
UNION ALL BY NAME
SELECT *, 'trend' AS view_name, count(*) OVER (PARTITION BY batch_date) AS total_rows,
    row_number() OVER (PARTITION BY batch_date ORDER BY window_start DESC, sentiment)::INT AS place
FROM ({sql.sliding_trend("so_far", "batch_date")}) QUALIFY place <= 20"""
