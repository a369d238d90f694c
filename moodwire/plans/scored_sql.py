"""DuckDB reference SQL for the queries on the table of scored articles."""

from moodwire.plans import shared_sql as sql

_DISTINCT_SCORED_ARTICLES = "(SELECT DISTINCT * FROM scored_articles)"

LABEL_DISTRIBUTION = f"""
SELECT sentiment, count(arrival_seq) AS article_count,
    count(arrival_seq) / nullif((SELECT count(*) FROM scored_articles), 0) AS share,
    avg(sentiment_score::DOUBLE) AS avg_score
FROM {sql.STANDARD_LABELS} FULL JOIN scored_articles USING (sentiment) GROUP BY sentiment"""

LABEL_THRESHOLD_SWEEP = f"""
WITH relabelled AS (
    SELECT unnest([5, 10, 25, 50]) AS threshold_pct, sentiment AS stored,
        round(sentiment_score::DOUBLE * 10000) AS points
    FROM scored_articles)
SELECT threshold_pct, {sql.LABEL_COUNTS}, count(*) FILTER (sentiment <> stored) AS changed_count
FROM (SELECT unnest([5, 10, 25, 50]) AS threshold_pct)
LEFT JOIN (
    SELECT *, CASE WHEN points >= threshold_pct * 100 THEN 'positive'
        WHEN points <= -threshold_pct * 100 THEN 'negative' ELSE 'neutral' END AS sentiment
    FROM relabelled) USING (threshold_pct)
GROUP BY threshold_pct"""

LATEST_HEADLINES_PER_SOURCE = f"""
SELECT source, row_number() OVER (PARTITION BY source ORDER BY arrival_seq DESC)::INT AS place,
    arrival_seq, title[1:80] AS short_title, sentiment, sentiment_score
FROM (SELECT * REPLACE (coalesce(source, 'unknown') AS source) FROM {_DISTINCT_SCORED_ARTICLES}) QUALIFY place <= 20"""

EXTREME_HEADLINES_PER_DAY = f"""
SELECT event_time::DATE AS event_date, sentiment,
    row_number() OVER (PARTITION BY event_time::DATE, sentiment
        ORDER BY if(sentiment = 'positive', -sentiment_score, sentiment_score), arrival_seq)::INT AS place,
    arrival_seq, title, source, sentiment_score
FROM ({sql.with_event_time(_DISTINCT_SCORED_ARTICLES)}) WHERE sentiment IN ('positive', 'negative') QUALIFY place <= 5"""

SOURCE_SENTIMENT_SUMMARY = f"""
SELECT coalesce(source, 'unknown') AS source, count(*) AS article_count,
    count(DISTINCT id) FILTER (id <> '') AS url_count, {sql.LABEL_COUNTS},
    avg(sentiment_score::DOUBLE) AS avg_score, min(sentiment_score) AS min_score,
    max(sentiment_score) AS max_score
FROM scored_articles GROUP BY 1"""

TOPIC_SENTIMENT_BREAKDOWN = f"""
SELECT topic, count(arrival_seq) AS article_count, {sql.LABEL_COUNTS},
    avg(sentiment_score::DOUBLE) AS avg_score,
    rank() OVER (ORDER BY count(arrival_seq) DESC)::INT AS topic_rank
FROM (SELECT DISTINCT topic FROM topic_keywords) LEFT JOIN ({sql.TOPIC_MENTIONS}) USING (topic)
GROUP BY topic"""

SOURCE_TOPIC_SLANT = f"""
WITH mentions AS (
    SELECT topic, coalesce(source, 'unknown') AS source, sentiment_score::DOUBLE AS score
    FROM ({sql.TOPIC_MENTIONS})),
own AS (SELECT topic, source, count(*) AS article_count, avg(score) AS avg_score FROM mentions GROUP BY ALL)
SELECT own.*, avg(score) AS others_avg_score, avg_score - avg(score) AS slant
FROM own JOIN mentions other ON other.topic = own.topic AND other.source <> own.source
WHERE article_count >= 5
GROUP BY own.topic, own.source, article_count, avg_score HAVING count(*) >= 5"""

DAILY_LABEL_SHARE = f"""
WITH days AS (
    SELECT event_time::DATE AS event_date, label AS sentiment, count(*) AS total,
        count(*) FILTER (stored = label) AS article_count
    FROM (SELECT event_time, sentiment AS stored, unnest(['positive', 'neutral', 'negative']) AS label
          FROM ({sql.with_event_time("scored_articles")}))
    GROUP BY ALL)
SELECT d.event_date, d.sentiment, d.article_count, d.article_count / d.total AS share,
    p.article_count / p.total AS previous_share,
    ['down', 'flat', 'up'][sign(d.article_count * p.total - p.article_count * d.total) + 2] AS direction
FROM days d LEFT JOIN days p ON p.event_date = d.event_date - 1 AND p.sentiment = d.sentiment"""

RISING_HEADLINE_KEYWORDS = f"""
WITH hourly AS (
    SELECT hour_start, word, count(*) AS article_count, avg(sentiment_score::DOUBLE) AS avg_score
    FROM (SELECT date_trunc('hour', event_time) AS hour_start, sentiment_score,
              unnest(list_distinct({sql.words("title")})) AS word
          FROM ({sql.with_event_time(_DISTINCT_SCORED_ARTICLES)}))
    GROUP BY ALL),
compared AS (
    SELECT h.hour_start, h.word, h.article_count, h.avg_score,
        coalesce(sum(e.article_count), 0)::BIGINT AS earlier_count
    FROM hourly h LEFT JOIN hourly e ON e.word = h.word
        AND e.hour_start < h.hour_start AND e.hour_start >= h.hour_start - INTERVAL 24 HOUR
    WHERE h.article_count >= 2 GROUP BY ALL)
SELECT hour_start, row_number() OVER (PARTITION BY hour_start ORDER BY lift DESC, word)::INT AS place,
    word, article_count, earlier_count, lift, avg_score
FROM (SELECT *, (24 * article_count + 24) / (earlier_count + 24) AS lift FROM compared) QUALIFY place <= 5"""

SENTIMENT_TREND_BACKFILL = sql.sliding_trend("scored_articles")

SCORED_TABLE_COMPACTION = f"""
SELECT arrival_seq, id, title, text, source, timestamp, sentiment, sentiment_score,
    {sql.parse_iso_timestamp("timestamp")}::DATE AS event_date, count(*) AS copies
FROM scored_articles GROUP BY ALL"""

SCORED_TABLE_RESCORE = f"""
SELECT sentiment AS old_sentiment, {sql.label("score")} AS new_sentiment, count(*) AS article_count,
    avg(abs(score - round(sentiment_score::DOUBLE, 4))) AS avg_change
FROM ({sql.with_score(_DISTINCT_SCORED_ARTICLES, "title")}) GROUP BY ALL"""

_LATEST_PER_ID = "WHERE id <> '' QUALIFY row_number() OVER (PARTITION BY id ORDER BY arrival_seq DESC) = 1"

SCORED_TABLE_UPSERT = f"""
WITH target AS (FROM scored_articles {_LATEST_PER_ID}), changes AS (FROM raw_articles {_LATEST_PER_ID})
SELECT id, title, text, source, timestamp, {sql.label("score")} AS sentiment, score::FLOAT AS sentiment_score,
    if(id IN (SELECT id FROM target), 'updated', 'inserted') AS merge_action
FROM ({sql.with_score("changes", "title")})
UNION ALL
SELECT id, title, text, source, timestamp, sentiment, sentiment_score, 'kept'
FROM target ANTI JOIN changes USING (id)"""

SINK_RECONCILIATION = f"""
SELECT id, coalesce(sent, 0) AS message_count, coalesce(kept, 0) AS table_count,
    CASE WHEN kept IS NULL THEN 'missing_in_table' WHEN sent IS NULL THEN 'missing_in_stream'
        WHEN kept > sent THEN 'extra_in_table' ELSE 'extra_in_stream' END AS finding
FROM (SELECT id, count(*) AS sent FROM ({sql.decoded_messages("scored_messages")}) WHERE id <> '' GROUP BY id)
FULL JOIN (SELECT id, count(*) AS kept FROM scored_articles WHERE id <> '' GROUP BY id) USING (id)
WHERE sent IS DISTINCT FROM kept"""

SCORED_TABLE_RETENTION = f"""
SELECT coalesce(strftime(event_time, '%Y-%m-%d'), 'undated') AS period, coalesce(source, 'unknown') AS source,
    sentiment, count(*) FILTER (event_time < '2025-03-07 12:00:00') AS expired_count,
    count(*) - expired_count AS kept_count, avg(sentiment_score::DOUBLE) AS avg_score
FROM (SELECT *, {sql.parse_iso_timestamp("timestamp")} AS event_time FROM {_DISTINCT_SCORED_ARTICLES}) GROUP BY 1, 2, 3"""

SCORED_TABLE_REPAIR = sql.restored_articles("count(*) OVER ()")
