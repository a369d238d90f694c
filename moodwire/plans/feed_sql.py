"""DuckDB reference SQL for the queries on the news feed."""

from moodwire.plans import shared_sql as sql

FEED_PAYLOAD_SCAN = f"""
SELECT poll_id,
    CASE WHEN NOT readable THEN 'unreadable' WHEN status = 'ok' THEN 'ok' ELSE 'error' END AS outcome,
    if(outcome = 'error', message, NULL) AS message,
    if(outcome = 'ok', coalesce(len([a FOR a IN articles IF a IS NOT NULL]), 0), 0)::INT AS article_count,
    if(outcome = 'ok', coalesce(list_unique([a.url FOR a IN articles IF a.url <> '']), 0), 0)::INT
        AS url_count
FROM ({sql.DECODED_PAYLOADS})"""

FEED_ERROR_REPORT = f"""
WITH responses AS (
    SELECT status, coalesce(message, 'unknown') AS message, {sql.to_utc("fetched_at")} AS fetched,
        fetched::DATE AS fetch_date
    FROM feed_responses)
SELECT fetch_date, message, count(*) AS failure_count, min(fetched) AS first_at, max(fetched) AS last_at,
    count(*) / (SELECT count(*) FROM responses r WHERE r.fetch_date = f.fetch_date) AS share
FROM responses f WHERE status IS DISTINCT FROM 'ok' GROUP BY fetch_date, message"""

FEED_ARTICLE_ROWS = sql.article_occurrences()

ARTICLE_KEYWORD_SELECTION = f"""
SELECT poll_id, article_pos, id, title,
    CASE WHEN in_title AND in_description THEN 'both' WHEN in_title THEN 'title'
        ELSE 'description' END AS matched_in
FROM (SELECT *, contains(lower(title), 'technology') AS in_title,
          contains(lower(description), 'technology') AS in_description
      FROM ({sql.article_occurrences()}))
WHERE language = 'en' AND (in_title OR in_description)"""

NEWEST_ARTICLES_PER_KEYWORD = f"""
SELECT keyword,
    row_number() OVER (PARTITION BY keyword ORDER BY published_at DESC, poll_id, article_pos)::INT AS place,
    id, title, published_at
FROM ({sql.first_occurrences()})
JOIN (SELECT DISTINCT lower(keyword) AS keyword FROM topic_keywords WHERE keyword <> '')
    ON contains(lower(title), keyword) OR contains(lower(description), keyword)
WHERE language = 'en' AND published_at IS NOT NULL
QUALIFY place <= 20"""

FIRST_SEEN_ARTICLES = f"""
SELECT id, poll_id, article_pos, title, source, sighting_count, title_count, last_seen_at
FROM ({sql.first_occurrences()})
JOIN (SELECT id, count(*) AS sighting_count, count(DISTINCT title) AS title_count,
    max(fetched_at) AS last_seen_at
      FROM ({sql.article_occurrences()}) GROUP BY id) USING (id)"""

ARTICLE_TEXT_CLEANING = f"""
SELECT poll_id, article_pos, {sql.clean_text("title")} AS title, {sql.clean_text("description")} AS text
FROM ({sql.article_occurrences()})"""

FEED_NEW_ARTICLES = f"""
SELECT id, poll_id, title, source FROM ({sql.published_articles()}) ANTI JOIN scored_articles USING (id)"""

FEED_BACKFILL_TO_TABLE = f"""
WITH articles AS ({sql.published_articles()})
SELECT id, title, text, source, timestamp, {sql.label("score")} AS sentiment, score::FLOAT AS sentiment_score
FROM ({sql.with_score("articles", "title")})"""

FEED_INGEST_FUNNEL = f"""
WITH fates AS (
    SELECT fetched_at::DATE AS fetch_date,
        CASE WHEN row_number() OVER (PARTITION BY id ORDER BY poll_id, article_pos) > 1 THEN 'repeated'
            WHEN {sql.clean_text("title")} = '' THEN 'empty' ELSE 'published' END AS fate
    FROM ({sql.article_occurrences()})),
days AS (
    SELECT {sql.to_utc("fetched_at")}::DATE AS fetch_date, count(*) AS response_count,
        count(*) FILTER (status IS DISTINCT FROM 'ok') AS failed_count
    FROM feed_responses GROUP BY ALL)
SELECT fetch_date, response_count, failed_count, count(fate) AS sighting_count,
    count(*) FILTER (fate = 'repeated') AS repeated_count,
    count(*) FILTER (fate = 'empty') AS empty_title_count,
    count(*) FILTER (fate = 'published') AS published_count
FROM days LEFT JOIN fates USING (fetch_date) GROUP BY ALL"""

FEED_PAGE_GAPS = f"""
WITH urls AS (
    SELECT DISTINCT poll_id, fetched_at::DATE AS fetch_date, id,
        poll_id = min(poll_id) OVER (PARTITION BY id) AS is_new
    FROM ({sql.article_occurrences()}) WHERE id <> ''),
pages AS (
    SELECT poll_id, fetch_date, count(*) AS listed, count(*) FILTER (is_new) AS new FROM urls GROUP BY ALL)
SELECT fetch_date, count(*) AS page_count, count(*) FILTER (new = listed) AS gap_count,
    max(new) AS most_new_urls, sum(new) / sum(listed) AS new_share
FROM pages GROUP BY fetch_date"""

EDITED_HEADLINE_LABELS = f"""
WITH ends AS (
    SELECT first(title ORDER BY poll_id, article_pos) AS first_title,
        last(title ORDER BY poll_id, article_pos) AS last_title
    FROM (SELECT * REPLACE ({sql.clean_text("title")} AS title) FROM ({sql.article_occurrences()}))
    WHERE id <> '' GROUP BY id),
edited AS (FROM ends WHERE first_title <> last_title AND first_title <> '' AND last_title <> ''),
half_scored AS ({sql.with_score("edited", "first_title", "first_score")})
SELECT {sql.label("first_score")} AS first_sentiment, {sql.label("last_score")} AS last_sentiment,
    count(*) AS article_count, avg(last_score - first_score) AS avg_shift
FROM ({sql.with_score("half_scored", "last_title", "last_score")}) GROUP BY ALL"""

FEED_DELAY_BY_SOURCE = f"""
SELECT source, count(*) AS article_count, count(*) FILTER (delay < 0) AS early_count,
    list(delay ORDER BY delay)[(count(*) + 1) // 2] AS median_seconds,
    list(delay ORDER BY delay)[(95 * count(*) + 99) // 100] AS p95_seconds,
    max(delay) AS max_seconds
FROM (SELECT source, floor((epoch_us(fetched_at) - epoch_us(published_at)) / 1e6)::BIGINT AS delay
      FROM ({sql.first_occurrences()}) WHERE id <> '' AND published_at IS NOT NULL)
GROUP BY source"""
