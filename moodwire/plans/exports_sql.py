"""DuckDB reference SQL for the queries on the lines of raw comment exports."""

from moodwire.plans import shared_sql as sql

_RECORDS = sql.export_records()
_FLAT_RECORDS = sql.export_records("replace(value, chr(13), '')")

MOST_COMMENTED_TRAILER = f"""
SELECT title AS video_title, count(*) AS comment_count FROM ({_RECORDS})
WHERE fields[1] <> 'video_id' AND title <> ''
GROUP BY title ORDER BY comment_count DESC, title LIMIT 1"""

TRAILER_MEAN_SENTIMENT = f"""
SELECT title AS video_title, printf('%.4f', sum(label) / count(*))::DOUBLE AS avg_sentiment
FROM ({_FLAT_RECORDS})
WHERE len(fields) >= 6 AND fields[1] <> 'video_id' AND title <> '' AND label IS NOT NULL GROUP BY title"""

COMMENT_KEYWORD_COUNTS = f"""
SELECT word, count(*) AS word_count
FROM (SELECT unnest({sql.words("fields[5]")}) AS word FROM ({_RECORDS}) WHERE fields[1] <> 'video_id')
GROUP BY word"""

COMMENT_REPORTS_BATCH = f"""
SELECT 'top_trailer' AS report, video_title AS item, comment_count::DOUBLE AS figure
FROM ({MOST_COMMENTED_TRAILER})
UNION ALL SELECT 'mean_sentiment', video_title, avg_sentiment FROM ({TRAILER_MEAN_SENTIMENT})
UNION ALL SELECT 'keywords', word, word_count FROM ({COMMENT_KEYWORD_COUNTS})"""

COMMENT_LINE_FIELDS = (
    f"SELECT line_id, fields, len(fields)::INT AS field_count FROM ({_RECORDS})"
)

COMMENT_TABLE_LOAD = f"""
SELECT line_id, fields[1] AS video_id, title AS video_title, {sql.parse_iso_timestamp("fields[3]")} AS posted_at,
    fields[5] AS processed_comment, label AS sentiment, len(fields) > 6 AS shifted
FROM ({_RECORDS})
WHERE len(fields) >= 6 AND fields[1] <> 'video_id' AND title <> '' AND label IS NOT NULL"""

COMMENT_LINE_REJECTS = f"""
SELECT file_name, job,
    CASE WHEN len(fields) = 0 THEN 'blank' WHEN fields[1] = 'video_id' THEN 'header'
        WHEN len(fields) < width THEN 'short' WHEN job = 'sentiment' AND label IS NULL THEN 'bad_label'
        WHEN job <> 'keywords' AND title = '' THEN 'no_title' ELSE 'used' END AS outcome,
    count(*) AS line_count
FROM (SELECT *, 'count' AS job, 2 AS width FROM ({_RECORDS})
      UNION ALL SELECT *, 'keywords', 5 FROM ({_RECORDS})
      UNION ALL SELECT *, 'sentiment', 6 FROM ({_FLAT_RECORDS}))
GROUP BY ALL"""

_SINGLE_LINE_COLUMNS = ", ".join(
    f"regexp_replace(coalesce({name}, ''), '[\\r\\n]', ' ', 'g') AS {name}"
    for name in ("video_id", "video_title", "comment_text")
)

COMMENT_EXPORT_PREPARATION = f"""
WITH flat AS (SELECT posted_at, {_SINGLE_LINE_COLUMNS} FROM trailer_comments),
prepared AS (SELECT *, {sql.clean_text("comment_text")} AS processed_comment FROM flat)
SELECT video_id, video_title, coalesce(strftime({sql.to_utc("posted_at")}, '%Y-%m-%dT%H:%M:%S.%f'), '') AS posted_at,
    comment_text, processed_comment, (score >= 0.05)::INT - (score <= -0.05)::INT AS sentiment
FROM ({sql.with_score("prepared", "processed_comment")})"""
