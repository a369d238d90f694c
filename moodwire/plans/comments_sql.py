"""DuckDB reference SQL for the queries on the typed table of trailer comments."""

from moodwire.plans import shared_sql as sql

_WORDS = sql.words("processed_comment")
_LABELLED = "(FROM trailer_comments WHERE sentiment IN (-1, 0, 1))"
_LABEL_COUNTS = """count(*) FILTER (sentiment = 1) AS positive_count,
    count(*) FILTER (sentiment = 0) AS neutral_count, count(*) FILTER (sentiment = -1) AS negative_count"""

TRAILER_RANKING = f"""
SELECT video_title, count(*) AS comment_count,
    count(DISTINCT video_id) FILTER (video_id <> '') AS video_count,
    rank() OVER (ORDER BY count(*) DESC) AS trailer_rank, count(*) / sum(count(*)) OVER () AS share
FROM ({sql.TITLED_COMMENTS}) GROUP BY video_title"""

TRAILER_SENTIMENT_BREAKDOWN = f"""
SELECT video_title, {_LABEL_COUNTS},
    count(*) - positive_count - neutral_count - negative_count AS unlabelled_count,
    (positive_count - negative_count) / nullif(positive_count + neutral_count + negative_count, 0)
        AS avg_sentiment
FROM ({sql.TITLED_COMMENTS}) GROUP BY video_title"""

BEST_RECEIVED_TRAILERS = f"""
WITH rated AS (
    SELECT video_title, count(*) AS labelled_count, avg(sentiment) AS avg_sentiment,
        list(sentiment) || [-1, 0, 1] AS padded
    FROM ({sql.TITLED_COMMENTS}) WHERE sentiment IN (-1, 0, 1) GROUP BY video_title)
SELECT row_number() OVER (ORDER BY round(lower_bound, 12) DESC, video_title)::INT AS place, *
FROM (SELECT * EXCLUDE padded,
          list_avg(padded) - 1.96 * sqrt(list_var_pop(padded) / (len(padded) + 1)) AS lower_bound
      FROM rated)
QUALIFY place <= 20"""

TRAILER_SENTIMENT_OVER_TIME = f"""
SELECT DISTINCT video_title, posted_date, (posted_date - min(posted_date) OVER so_far)::INT AS day_number,
    count(*) OVER one_day AS comment_count, avg(sentiment) OVER one_day AS day_avg,
    count(*) OVER so_far AS running_count, avg(sentiment) OVER so_far AS running_avg
FROM (SELECT *, posted_at::DATE AS posted_date FROM ({sql.TITLED_COMMENTS}))
WHERE posted_date IS NOT NULL AND sentiment IN (-1, 0, 1)
WINDOW one_day AS (PARTITION BY video_title, posted_date),
    so_far AS (PARTITION BY video_title ORDER BY posted_date)"""

DAILY_TOP_TRAILERS = f"""
WITH chart AS (
    SELECT posted_date, video_title, count(*) AS comment_count,
        row_number() OVER (PARTITION BY posted_date ORDER BY count(*) DESC, video_title)::INT AS place
    FROM (SELECT *, posted_at::DATE AS posted_date FROM ({sql.TITLED_COMMENTS}))
    WHERE posted_date IS NOT NULL GROUP BY posted_date, video_title)
SELECT c.posted_date, c.place, c.video_title, c.comment_count, p.place AS previous_place
FROM chart c LEFT JOIN chart p ON p.video_title = c.video_title AND p.posted_date = c.posted_date - 1
WHERE c.place <= 10"""

TRAILER_IDENTITY_GROUPS = f"""
WITH RECURSIVE videos AS (
    SELECT video_id, count(*) AS comment_count FROM trailer_comments WHERE video_id <> '' GROUP BY video_id),
namings AS (SELECT DISTINCT video_id, video_title FROM ({sql.TITLED_COMMENTS}) WHERE video_id <> ''),
reach AS (
    SELECT video_id, video_id AS reached FROM videos
    UNION
    SELECT reach.video_id, b.video_id
    FROM reach JOIN namings a ON a.video_id = reached JOIN namings b USING (video_title))
SELECT video_id, group_id, comment_count, count(*) OVER (PARTITION BY group_id) AS group_videos,
    sum(comment_count) OVER (PARTITION BY group_id)::BIGINT AS group_comments
FROM videos JOIN (SELECT video_id, min(reached) AS group_id FROM reach GROUP BY video_id) USING (video_id)"""

TOP_COMMENT_KEYWORDS = f"""
SELECT row_number() OVER (ORDER BY count(*) DESC, word)::INT AS place, word,
    count(*) AS word_count, count(DISTINCT comment_id) AS comment_count
FROM (SELECT comment_id, unnest({_WORDS}) AS word FROM trailer_comments) GROUP BY word QUALIFY place <= 100"""

TOP_KEYWORD_PAIRS = f"""
SELECT row_number() OVER (ORDER BY count(*) DESC, first_word, second_word)::INT AS place,
    first_word, second_word, count(*) AS pair_count
FROM (SELECT unnest(list) AS first_word, unnest(list[2:]) AS second_word
      FROM (SELECT {_WORDS} AS list FROM trailer_comments))
WHERE second_word IS NOT NULL GROUP BY first_word, second_word QUALIFY place <= 100"""

TRENDING_COMMENT_KEYWORDS = f"""
WITH daily AS (
    SELECT posted_date, word, count(*) AS word_count
    FROM (SELECT {sql.to_utc("posted_at")}::DATE AS posted_date, unnest({_WORDS}) AS word
          FROM trailer_comments WHERE posted_at IS NOT NULL)
    GROUP BY ALL),
compared AS (
    SELECT d.posted_date, d.word, d.word_count, coalesce(sum(e.word_count), 0)::BIGINT AS earlier_count
    FROM daily d LEFT JOIN daily e ON e.word = d.word AND d.posted_date - e.posted_date BETWEEN 1 AND 7
    WHERE d.word_count >= 3 GROUP BY ALL)
SELECT posted_date,
    row_number() OVER (PARTITION BY posted_date ORDER BY lift DESC, word_count DESC, word)::INT AS place,
    word, word_count, earlier_count, lift
FROM (SELECT *, (7 * word_count + 7) / (earlier_count + 7) AS lift FROM compared) QUALIFY place <= 10"""

TRAILER_DISTINCTIVE_KEYWORDS = f"""
WITH counts AS (
    SELECT video_title, word, count(*) AS word_count, count(*) OVER (PARTITION BY word) AS trailer_count
    FROM (SELECT video_title, unnest({_WORDS}) AS word FROM ({sql.TITLED_COMMENTS}))
    GROUP BY video_title, word),
weighed AS (
    SELECT *, word_count * ln((SELECT count(DISTINCT video_title) FROM counts) / trailer_count) AS weight
    FROM counts)
SELECT video_title,
    row_number() OVER (PARTITION BY video_title ORDER BY round(weight, 6) DESC, word)::INT AS place,
    word, word_count, trailer_count, weight
FROM weighed WHERE weight > 0 QUALIFY place <= 5"""

KEYWORD_SENTIMENT = f"""
SELECT word, count(*) AS comment_count, {_LABEL_COUNTS}, avg(sentiment) AS avg_sentiment
FROM (SELECT sentiment, unnest(list_distinct({_WORDS})) AS word FROM {_LABELLED})
GROUP BY word HAVING count(*) >= 10"""

COMMENT_LABEL_AGREEMENT = f"""
WITH scored AS (
    SELECT sentiment AS given_label, (score >= 0.05)::INT - (score <= -0.05)::INT AS scored_label, comment_id
    FROM ({sql.with_score(_LABELLED, "comment_text")})),
cells AS (SELECT given_label, unnest([-1, 0, 1]) AS scored_label
    FROM (SELECT unnest([-1, 0, 1]) AS given_label))
SELECT given_label, scored_label, count(comment_id) AS comment_count,
    comment_count / nullif(sum(comment_count) OVER (PARTITION BY given_label), 0) AS share_of_given,
    comment_count / nullif(sum(comment_count) OVER (PARTITION BY scored_label), 0) AS share_of_scored
FROM cells LEFT JOIN scored USING (given_label, scored_label) GROUP BY given_label, scored_label"""

LABEL_THRESHOLD_CALIBRATION = f"""
WITH scored AS (
    SELECT comment_id % 5 = 0 AS held_out, sentiment, trunc(round(score * 10000) / 100) AS points,
        count(*) AS n
    FROM ({sql.with_score(_LABELLED, "comment_text")}) GROUP BY ALL),
grid AS (SELECT p, unnest(range(1, 100)) AS m FROM (SELECT unnest(range(1, 100)) AS p)),
tried AS (
    SELECT p::INT AS positive_pct, m::INT AS negative_pct,
        sum(n * hit) FILTER (NOT held_out) / sum(n) FILTER (NOT held_out) AS train_accuracy,
        sum(n * hit) FILTER (held_out) / sum(n) FILTER (held_out) AS test_accuracy
    FROM (SELECT *, (sentiment = (points >= p)::INT - (points <= -m)::INT)::INT AS hit
          FROM grid LEFT JOIN scored ON true)
    GROUP BY ALL)
SELECT 'default' AS setting, * FROM tried WHERE positive_pct = 5 AND negative_pct = 5
UNION ALL
(SELECT 'learned', * FROM tried ORDER BY train_accuracy DESC, positive_pct, negative_pct LIMIT 1)"""

_PROPAGATION_PASSES = ",\n".join(f"""values_{step + 1} AS MATERIALIZED (
    SELECT word, coalesce(fixed, avg(mean)) AS value
    FROM uses JOIN vocabulary USING (word)
    JOIN (SELECT comment_id, avg(value) AS mean FROM uses JOIN values_{step} USING (word) GROUP BY comment_id)
        USING (comment_id)
    GROUP BY word, fixed)""" for step in range(10))

LEXICON_EXPANSION = f"""
WITH uses AS MATERIALIZED (SELECT comment_id, unnest(list_distinct({_WORDS})) AS word FROM trailer_comments),
vocabulary AS MATERIALIZED (
    SELECT word, count(*) AS comment_count,
        CASE WHEN kind = 'word' THEN valence WHEN kind IS NOT NULL THEN 0 END AS fixed
    FROM uses LEFT JOIN sentiment_lexicon ON token = word GROUP BY word, kind, valence),
values_0 AS (SELECT word, coalesce(fixed, 0) AS value FROM vocabulary),
{_PROPAGATION_PASSES}
SELECT word, comment_count, value AS valence FROM vocabulary JOIN values_10 USING (word)
WHERE fixed IS NULL AND comment_count >= 5"""
