"""DuckDB SQL fragments shared by multiple queries.

The queries expect each input table to be registered as a view with the same name.
"""

_WHITESPACE_CHARS = r"\t-\r\x{1c}- \x{85}\pZ"


def strip_whitespace(text: str) -> str:
    return f"regexp_replace({text}, '^[{_WHITESPACE_CHARS}]+|[{_WHITESPACE_CHARS}]+$', '', 'g')"


def clean_text(text: str) -> str:
    without_urls = (
        f"regexp_replace(coalesce({text}, ''), 'http[^{_WHITESPACE_CHARS}]+', '', 'g')"
    )
    return f"trim(regexp_replace({without_urls}, '[^A-Za-z0-9 .,!?]', '', 'g'), ' ')"


def words(text: str) -> str:
    return f"regexp_extract_all(lower(coalesce({text}, '')), '[a-z]{{3,}}')"


def tokenize(text: str) -> str:
    raw_tokens = (
        f"regexp_split_to_array(coalesce({text}, ''), '[{_WHITESPACE_CHARS}]+')"
    )
    stripped_token = "regexp_replace(piece, '^[[:punct:]]+|[[:punct:]]+$', '', 'g')"
    return f"list_filter([{stripped_token} FOR piece IN {raw_tokens}], lambda token: token <> '')"


def to_utc(timestamp: str) -> str:
    """Convert to a timezone-naive UTC timestamp, regardless of the connection's time zone."""
    return f"make_timestamp(epoch_us({timestamp}))"


def parse_iso_timestamp(text: str) -> str:
    """Parse ISO-8601 text into a timezone-naive UTC timestamp."""
    naive_pattern = r"\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):\d\d(:\d\d(\.\d+)?)?)?"
    return f"""(CASE
        WHEN regexp_full_match({text}, '{naive_pattern}') THEN try_cast({text} AS TIMESTAMP)
        WHEN regexp_full_match({text}, '{naive_pattern}(Z|[+-]\\d\\d(:?\\d\\d)?)')
        THEN {to_utc(f"try_cast({text} AS TIMESTAMPTZ)")} END)"""


def label(score: str) -> str:
    return f"""CASE WHEN {score} >= 0.05 THEN 'positive'
        WHEN {score} <= -0.05 THEN 'negative' ELSE 'neutral' END"""


def parse_json_object(text: str) -> str:
    """Parse text as JSON, yielding null unless it is a single well-formed object."""
    return f"""CASE WHEN json_valid({text})
        THEN CASE WHEN json_type({text}) = 'OBJECT' THEN ({text})::JSON END END"""


def with_score(relation: str, text_col: str, score_col: str = "score") -> str:
    """Build a query that adds the sentiment score of ``text_col`` to ``relation`` as ``score_col``."""
    return f"""
    WITH texts AS (SELECT DISTINCT {text_col} AS body FROM {relation}),
    uses AS (
        SELECT body, unnest(list) AS spelling, generate_subscripts(list, 1) AS place
        FROM (SELECT body, {tokenize("body")} AS list FROM texts)),
    entries AS (
        SELECT body, place, spelling, kind, valence,
            min(place) FILTER (lower(spelling) = 'but') OVER (PARTITION BY body) AS turn
        FROM uses LEFT JOIN sentiment_lexicon ON token = lower(spelling)),
    adjusted AS (
        SELECT w.body,
            (w.valence + sign(w.valence) * (
                if(regexp_matches(w.body, '[a-z]') AND NOT regexp_matches(w.spelling, '[a-z]'), 0.733, 0)
                + coalesce(sum(m.valence * [1, 0.95, 0.9][w.place - m.place])
                    FILTER (m.kind = 'booster'), 0)))
            * pow(-0.74, count(*) FILTER (m.kind = 'negator'))
            * CASE WHEN w.place < w.turn THEN 0.5 WHEN w.place > w.turn THEN 1.5 ELSE 1 END AS valence
        FROM entries w LEFT JOIN (FROM entries WHERE kind <> 'word') m
            ON m.body = w.body AND w.place - m.place BETWEEN 1 AND 3
        WHERE w.kind = 'word'
        GROUP BY w.body, w.place, w.spelling, w.valence, w.turn),
    sums AS (
        SELECT body, round(sum(valence), 9) AS plain,
            plain + sign(plain) * 0.292 * least(4, length(body) - length(replace(body, '!', ''))) AS s
        FROM adjusted GROUP BY body)
    SELECT r.*, coalesce(round(s / sqrt(s * s + 15), 4), 0) AS {score_col}
    FROM {relation} r LEFT JOIN sums ON sums.body = r.{text_col}"""


def article_occurrences(responses: str = "feed_responses") -> str:
    return f"""
    SELECT poll_id, (place - 1)::INT AS article_pos, {to_utc("fetched_at")} AS fetched_at,
        coalesce(a.url, '') AS id, a.title, a.description,
        coalesce(a.source.name, 'unknown') AS source, a.language,
        {parse_iso_timestamp("a.published_at")} AS published_at
    FROM (SELECT poll_id, fetched_at, unnest(articles) AS a, generate_subscripts(articles, 1) AS place
          FROM {responses} WHERE status = 'ok')
    WHERE a IS NOT NULL"""


def first_occurrences(
    responses: str = "feed_responses", predicate: str = "true"
) -> str:
    return f"""
    FROM ({article_occurrences(responses)}) WHERE {predicate}
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY poll_id, article_pos) = 1"""


def published_articles(
    responses: str = "feed_responses", predicate: str = "true"
) -> str:
    return f"""
    FROM (SELECT id, poll_id, {clean_text("title")} AS title, {clean_text("description")} AS text, source,
              strftime(fetched_at, '%Y-%m-%dT%H:%M:%S.%f') AS timestamp
          FROM ({first_occurrences(responses, predicate)}))
    WHERE title <> ''"""


DECODED_PAYLOADS = f"""
    SELECT poll_id, fetched_at, doc IS NOT NULL AS readable,
        doc ->> '$.status' AS status, doc ->> '$.message' AS message,
        [if(json_type(entry) = 'NULL' OR entry IS NULL, NULL, {{
            url: entry ->> '$.url', title: entry ->> '$.title',
            description: entry ->> '$.description', source: {{name: entry ->> '$.source.name'}},
            published_at: entry ->> '$.published_at', language: entry ->> '$.language'}})
         FOR entry IN json_extract(doc, '$.articles[*]')] AS articles
    FROM (SELECT *, {parse_json_object("body")} AS doc FROM feed_payloads)"""


def decoded_messages(table: str) -> str:
    return f"""
    SELECT arrival_seq, {to_utc("received_at")} AS received_at, doc IS NULL AS malformed,
        doc ->> '$.id' AS id, doc ->> '$.title' AS title, doc ->> '$.text' AS text,
        doc ->> '$.source' AS source, doc ->> '$.timestamp' AS timestamp,
        doc ->> '$.sentiment' AS given_sentiment,
        CASE WHEN json_type(doc, '$.sentiment_score') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            THEN (doc ->> '$.sentiment_score')::DOUBLE END AS given_score
    FROM (SELECT *, {parse_json_object("body")} AS doc FROM (SELECT *, try(decode(value)) AS body FROM {table}))"""


def with_event_time(relation: str) -> str:
    return f"FROM (SELECT *, {parse_iso_timestamp('timestamp')} AS event_time FROM {relation}) WHERE event_time IS NOT NULL"


def sliding_trend(relation: str, *group_keys: str) -> str:
    return f"""
    SELECT date_trunc('minute', event_time) - to_minutes(back) AS window_start,
        window_start + INTERVAL 5 MINUTE AS window_end, {", ".join([*group_keys, "sentiment"])},
        count(*) AS article_count, avg(sentiment_score::DOUBLE) AS avg_score
    FROM (SELECT *, unnest(range(5)) AS back FROM ({with_event_time(relation)})) GROUP BY ALL"""


TOPIC_MENTIONS = """
    SELECT a.*, topic FROM scored_articles a JOIN (SELECT DISTINCT topic FROM topic_keywords) t
    ON EXISTS (
        FROM topic_keywords k WHERE k.topic = t.topic AND keyword <> ''
        AND (contains(lower(a.title), lower(keyword)) OR contains(lower(a.text), lower(keyword))))"""

LABEL_COUNTS = """count(*) FILTER (sentiment = 'positive') AS positive_count,
    count(*) FILTER (sentiment = 'neutral') AS neutral_count,
    count(*) FILTER (sentiment = 'negative') AS negative_count"""

STANDARD_LABELS = "(SELECT unnest(['positive', 'neutral', 'negative']) AS sentiment)"

TITLED_COMMENTS = f"""
    FROM (SELECT * REPLACE ({strip_whitespace("video_title")} AS video_title, {to_utc("posted_at")} AS posted_at)
          FROM trailer_comments)
    WHERE video_title <> ''"""


def restored_articles(range_size: str) -> str:
    """Select articles found only in scored messages, numbering them in the highest free negative range of this size."""
    return f"""
    WITH lost AS (
        FROM ({decoded_messages("scored_messages")}) m
        WHERE id <> '' AND given_sentiment IN {STANDARD_LABELS} AND given_score BETWEEN -1 AND 1
            AND NOT EXISTS (FROM scored_articles a WHERE a.id = m.id AND a.timestamp IS NOT DISTINCT FROM m.timestamp)
        QUALIFY row_number() OVER (PARTITION BY id, timestamp ORDER BY arrival_seq) = 1)
    SELECT arrival_seq AS message_seq,
        (SELECT least(0, min(arrival_seq)) FROM scored_articles WHERE arrival_seq >= -(1::BIGINT << 48))
            - {range_size} + row_number() OVER (ORDER BY arrival_seq) - 1 AS arrival_seq,
        id, title, text, source, timestamp, given_sentiment AS sentiment, given_score::FLOAT AS sentiment_score
    FROM lost"""


def export_records(line: str = "rtrim(value, chr(13))") -> str:
    """Parse CSV export lines into ``fields``, ``title`` and a validated ``label``."""
    quoted_pattern = """(?s)^"((?:[^"]|"")*)"?(.*)"""
    raw_fields = (
        f"""regexp_extract_all(',' || line, ',((?:"(?:[^"]|"")*"?)?[^,]*)', 1)"""
    )
    unquoted_field = f"""if(starts_with(raw, '"'),
        replace(regexp_extract(raw, '{quoted_pattern}', 1), '""', '"') || regexp_extract(raw, '{quoted_pattern}', 2), raw)"""
    return f"""
    SELECT line_id, file_name, if(line = '', [], [{unquoted_field} FOR raw IN {raw_fields}]) AS fields,
        {strip_whitespace("fields[2]")} AS title, {strip_whitespace("fields[-1]")} AS label_text,
        CASE WHEN regexp_full_match(label_text, '-?0*[01]') THEN label_text::INT END AS label
    FROM (SELECT *, {line} AS line FROM comment_lines)"""
