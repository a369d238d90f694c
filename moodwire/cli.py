"""Command-line interface. Run with ``python -m moodwire JOB ...`` or through ``spark-submit``."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import datetime
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, SparkSession

from moodwire.jobs import (
    comment_exports,
    feed_archive,
    learning,
    messages,
    repair,
    retention,
    scored_table,
)
from moodwire.jobs.housekeeping import superseded_folders
from moodwire.operators import bloom, classifier, feed
from moodwire.operators.full_model import FullModel
from moodwire.operators.messages import decode_messages
from moodwire.operators.multiline import repair_records
from moodwire.operators.offsets import find_offset_gaps
from moodwire.operators.scoring import Scorer, SentimentModel
from moodwire.plans import named_queries
from moodwire.session import create_session
from moodwire.sources import text_files
from moodwire.sources.articles import stream_scored_table, open_scored_table
from moodwire.sources.plain import ParquetTable
from moodwire.sources.storage import Folder, scratch_folder
from moodwire.sources.tables import SCHEMAS, read_folder, replace_table, stream_folder
from moodwire.sources.topics import (
    KAFKA_RECORD_SCHEMA,
    FolderTopic,
    KafkaTopic,
    Topic,
    open_topic,
)
from moodwire.streaming import (
    comments,
    dashboard,
    delivery,
    ingest,
    scoring,
    system,
    trends,
)
from moodwire.streaming.inbox import intake_job, subscribe
from moodwire.streaming.job import StreamJob
from moodwire.streaming.repair import repair_job


def _setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, not {text}")
    return key, value


OPTIONS = {
    "input": {
        "required": True,
        "help": "what to read: a folder, or kafka://host:port/topic",
    },
    "output": {"required": True, "help": "the folder to write to"},
    "checkpoint": {
        "required": True,
        "help": "the folder from which the stream resumes",
    },
    "once": {"action": "store_true", "help": "process what is waiting, then stop"},
    "interval": {"default": "10 seconds", "help": "the time between micro-batches"},
    "show": {
        "action": "store_true",
        "help": "print the job's current result and don't run it",
    },
    "option": {
        "type": _setting,
        "action": "append",
        "default": [],
        "metavar": "KEY=VALUE",
        "help": "an option for reading streams or for Kafka, such as maxBytesPerTrigger=10000000000",
    },
    "lexicon": {
        "required": True,
        "help": "a Parquet lexicon, or a tab-separated .txt word list",
    },
    "full-model": {
        "action": "store_true",
        "help": "score with the full rules; implied by a .txt list",
    },
    "keyword": {
        "help": "ingest only articles whose title or description holds this, in any case"
    },
    "language": {"help": "ingest only articles in this language, such as en"},
    "keywords": {"required": True, "help": "a Parquet table of keyword and topic"},
    "stored": {"required": True, "help": "the Parquet table of scored articles"},
    "model": {
        "required": True,
        "help": "the model folder that classify-comments wrote",
    },
    "filter": {"required": True, "help": "the folder that url-filter wrote"},
    "topic": {
        "required": True,
        "help": "where to publish: a folder, or kafka://host:port/topic",
    },
    "broker": {
        "help": "kafka://host:port for both topics; by default they are folders"
    },
    "table": {
        "help": "a name in the catalog, under which plain SQL reads the current rows"
    },
    "live-view": {
        "action": "store_true",
        "help": "print scored rows and the trend as they change",
    },
    "parquet": {
        "action": "store_true",
        "help": "the input is a Parquet table, not raw files",
    },
    "report": {
        "action": "append",
        "choices": list(comment_exports.REPORTS),
        "help": "default: all",
    },
    "batch-id": {
        "type": int,
        "default": 0,
        "help": "the batch's number; a used one is skipped",
    },
    "buckets": {
        "type": int,
        "help": "the number of buckets, if the table is new; size it for growth",
    },
    "cut-off": {
        "type": datetime.fromisoformat,
        "help": "an ISO-8601 time, before which articles count as old",
    },
    "keep-days": {
        "type": int,
        "help": "the days before today that stay in the table; older articles become totals",
    },
    "memory": {
        "help": "how long to recognise a repeated message, such as '7 days'; by default for good"
    },
    "name": {"required": True, "help": "the query; an unknown name lists them all"},
}
_INPUT_OPTIONS = ("input", "lexicon", "keywords", "stored", "model", "filter")
_STREAM_OPTIONS = ("checkpoint", "once", "interval", "show", "option")
_TOPIC_OPTIONS = ("memory", *_STREAM_OPTIONS)
_SYSTEM_OPTIONS = (
    "parquet",
    "lexicon",
    "full-model",
    "broker",
    "table",
    "keyword",
    "language",
    "keep-days",
)
_SHOWN_ROWS = 100


class Call:
    """The Spark session and parsed arguments of one command invocation, with helpers to load its inputs."""

    def __init__(self, spark: SparkSession, args: argparse.Namespace):
        self.spark = spark
        self.args = args
        self.options = dict(vars(args).get("option", []))
        self.receiving: StreamJob | None = None

    def table(self, kind: str, path: str | None = None) -> DataFrame:
        return read_folder(self.spark, path or self.args.input, SCHEMAS[kind])

    def stream(self, kind: str) -> DataFrame:
        return stream_folder(
            self.spark, self.args.input, SCHEMAS[kind], options=self.options
        )

    def scored_stream(self) -> DataFrame:
        return stream_scored_table(
            self.spark, self.args.input, self.args.checkpoint, self.options
        )

    def topic(self, location: str) -> Topic:
        return open_topic(self.spark, location, self.options)

    def messages(self, checkpoint: str | None = None) -> DataFrame:
        inbox_path = f"{checkpoint or self.args.checkpoint}/inbox"
        self.receiving, stream = subscribe(
            self.topic(self.args.input), inbox_path, self.args.memory
        )
        return stream

    def records(self, stream: bool = False) -> DataFrame:
        """Read Kafka records from the broker or from a Parquet archive."""
        if isinstance(topic := self.topic(self.args.input), KafkaTopic):
            return topic.record_stream() if stream else topic.read_records()
        if stream:
            return stream_folder(
                self.spark, self.args.input, KAFKA_RECORD_SCHEMA, options=self.options
            )
        return read_folder(self.spark, self.args.input, KAFKA_RECORD_SCHEMA)

    def scored_table(self, path: str) -> ParquetTable:
        """Open an existing scored table by its ``--table`` catalog name, falling back to its path."""
        table_name = self.args.table
        if (
            not (table_name and self.spark.catalog.tableExists(table_name))
            and not Folder(self.spark, path).exists()
        ):
            raise SystemExit(f"there is no table at {path}")
        if "output" in self.args and _is_under_folder(self.args.output, path):
            raise SystemExit("--output must not lie inside the table")
        return open_scored_table(self.spark, path, table_name, numbered=True)

    def payloads(self) -> DataFrame:
        if self.args.parquet:
            return self.stream("feed_payloads")
        return text_files.stream_response_files(
            self.spark, self.args.input, self.options
        )

    def lines(self, reader: Callable = text_files.read_export_lines) -> DataFrame:
        return (
            self.table("comment_lines")
            if self.args.parquet
            else reader(self.spark, self.args.input)
        )

    def model(self) -> SentimentModel:
        if self.args.lexicon.endswith(".txt"):
            return FullModel(text_files.read_word_list(self.spark, self.args.lexicon))
        lexicon = self.table("sentiment_lexicon", self.args.lexicon)
        return FullModel(lexicon) if self.args.full_model else Scorer(lexicon)

    @property
    def search(self) -> feed.Search:
        return feed.Search(self.args.keyword, self.args.language)

    @property
    def keep(self) -> scoring.Keep | None:
        return scoring.Keep.in_output(self.args.output, self.args.keep_days)

    @property
    def locations(self) -> tuple[str, str]:
        return self.args.output, self.args.checkpoint


COMMANDS: dict[str, tuple[Callable[[Call], object], Sequence[str]]] = {}


def command(*options: str, output: bool = True):
    """Register a function as a subcommand with ``--input``, the given options and, by default, ``--output``."""
    options = ("input", *["output"] * output, *options)

    def register(handler: Callable[[Call], object]):
        COMMANDS[handler.__name__.strip("_").replace("_", "-")] = handler, options
        return handler

    return register


@command("lexicon", "full-model")
def _prepare_exports(call: Call):
    """Clean, score and label a table of raw comments, and write the CSV exports that the reports read."""
    comment_exports.prepare_exports(
        call.table("trailer_comments"), call.model(), call.args.output
    )


@command("parquet", "report")
def _comment_reports(call: Call):
    """Report the top trailer, mean sentiment per trailer and keyword counts from comment exports."""
    report_names = call.args.report or list(comment_exports.REPORTS)
    comment_exports.write_reports(call.lines(), call.args.output, report_names)


@command("parquet")
def _load_comments(call: Call):
    """Load comment exports into a typed table, and quarantine invalid lines."""
    comment_exports.load_comments(call.lines(), call.args.output)


@command("parquet")
def _repair_comments(call: Call):
    """Reassemble multi-line comments in the exports and write the resulting records."""
    replace_table(
        repair_records(call.lines(text_files.number_export_lines)), call.args.output
    )


@command()
def _classify_comments(call: Call):
    """Train a classifier on a table of comments, and predict a label for each one."""
    learning.classify_comments(call.table("trailer_comments"), call.args.output)


@command("model")
def _label_comments(call: Call):
    """Label a table of comments with a previously trained classifier."""
    model = read_folder(call.spark, call.args.model, classifier.MODEL_SCHEMA)
    predictions = classifier.predict(
        call.table("trailer_comments"), "processed_comment", model
    )
    replace_table(predictions.select("comment_id", "predicted_label"), call.args.output)


@command()
def _learn_lexicon(call: Call):
    """Learn a lexicon from a table of labelled comments."""
    learning.learn_lexicon(call.table("trailer_comments"), call.args.output)


@command()
def _decode_responses(call: Call):
    """Decode a table of response bodies, and quarantine malformed ones."""
    feed_archive.decode_responses(call.table("feed_payloads"), call.args.output)


@command("lexicon", "full-model", "table", "keyword", "language")
def _backfill(call: Call):
    """Ingest, score and store a table of decoded responses."""
    responses = call.table("feed_responses")
    feed_archive.backfill(
        responses, call.model(), call.args.output, call.args.table, call.search
    )


@command("stored", "topic", "option")
def _publish_new(call: Call):
    """Publish feed articles that aren't stored yet, and record seen URLs in the output."""
    stored_articles = call.table("scored_articles", call.args.stored)
    topic = call.topic(call.args.topic)
    feed_archive.publish_new_articles(
        call.table("feed_responses"), stored_articles, topic, call.args.output
    )


@command()
def _url_sketches(call: Call):
    """Store daily sketches of distinct URLs per source from a table of responses."""
    feed_archive.store_url_sketches(call.table("feed_responses"), call.args.output)


@command()
def _url_filter(call: Call):
    """Store a Bloom filter of the scored table's URLs."""
    feed_archive.store_url_filter(call.table("scored_articles"), call.args.output)


@command("filter")
def _screen_urls(call: Call):
    """Write the response URLs that are definitely new according to a stored Bloom filter."""
    url_filter = read_folder(call.spark, call.args.filter, bloom.SCHEMA)
    replace_table(
        feed_archive.screen_urls(call.table("feed_responses"), url_filter),
        call.args.output,
    )


@command("batch-id", "option")
def _replay_articles(call: Call):
    """Publish a table of articles to the output topic."""
    topic = call.topic(call.args.output)
    messages.replay_articles(call.table("raw_articles"), topic, call.args.batch_id)


@command("option")
def _validate_messages(call: Call):
    """Decode a raw topic into a table, and quarantine invalid messages."""
    messages.validate_messages(call.topic(call.args.input).read(), call.args.output)


@command("option")
def _topic_gaps(call: Call):
    """List the offset ranges missing from a Kafka topic or from a Parquet archive of its records."""
    replace_table(find_offset_gaps(call.records()), call.args.output)


@command()
def _backfill_trend(call: Call):
    """Rebuild the sliding-window trend from the scored table."""
    scored_table.backfill_trend(call.table("scored_articles"), call.args.output)


@command()
def _compact(call: Call):
    """Rewrite the scored table partitioned by date, deduplicating replayed rows."""
    scored_table.compact_table(call.table("scored_articles"), call.args.output)


@command("lexicon", "full-model")
def _rescore(call: Call):
    """Rescore the scored table with the current lexicon, and print the label changes."""
    scored_table.rescore_table(
        call.table("scored_articles"), call.model(), call.args.output
    ).show()


@command("stored", "lexicon", "full-model", "table", "buckets")
def _upsert(call: Call):
    """Score a table of articles and upsert them by URL into the table of current articles."""
    target = call.args.output, call.args.table
    scored_table.start_current_table(
        call.table("scored_articles", call.args.stored), *target, call.args.buckets
    )
    scored_table.merge_into_current_table(
        call.table("raw_articles"), call.model(), *target
    )


@command("cut-off", "table")
def _expire(call: Call):
    """Expire articles before the cut-off into totals in the output; with no cut-off, print the combined history."""
    table = call.scored_table(call.args.input)
    if call.args.cut_off:
        retention.expire_articles(table, call.args.output, call.args.cut_off)
    else:
        history = retention.article_history(table, call.args.output)
        history.orderBy("period", "source", "sentiment").show(
            _SHOWN_ROWS, truncate=False
        )


@command("cut-off", "table", output=False)
def _merge_files(call: Call):
    """Compact the scored table's small files in place, limited to dates before the cut-off if one is given."""
    retention.merge_small_files(call.scored_table(call.args.input), call.args.cut_off)


@command("stored", "table", "option")
def _repair_table(call: Call):
    """Restore the stored table's missing articles from the scored topic; quarantine invalid messages in the output."""
    topic = call.topic(call.args.input)
    table = call.scored_table(call.args.stored)
    restored, quarantined = repair.repair_table(topic.read(), table, call.args.output)
    print(
        f"{restored.count()} articles restored, {quarantined.count()} messages set aside"
    )


@command(output=False)
def _superseded(call: Call):
    """List superseded folders under the input, with their sizes in bytes. Nothing is deleted."""
    for folder in superseded_folders(Folder(call.spark, call.args.input)):
        print(f"{folder.size()}\t{folder.uri}")


@command("name")
def _query(call: Call):
    """Run a named query on a folder of input tables, and write its result as Parquet."""
    queries = named_queries()
    if call.args.name not in queries:
        raise SystemExit("the queries are: " + ", ".join(sorted(queries)))
    replace_table(
        queries[call.args.name](call.spark, call.args.input), call.args.output
    )


@command("parquet", "topic", "keyword", "language", *_STREAM_OPTIONS)
def _ingest(call: Call):
    """Stream feed responses to a topic of cleaned articles, and write failures to the output."""
    return ingest.ingest_job(
        call.payloads(), call.topic(call.args.topic), *call.locations, call.search
    )


@command(
    "lexicon", "full-model", "topic", "table", "live-view", "keep-days", *_TOPIC_OPTIONS
)
def _score(call: Call):
    """Stream the raw topic to the scored table, the scored topic and the trend."""
    output, checkpoint = call.locations
    return scoring.scoring_job(
        call.messages(),
        call.model(),
        f"{output}/table",
        checkpoint,
        topic=call.topic(call.args.topic),
        trend_path=f"{output}/trend",
        table_name=call.args.table,
        screens_path=f"{output}/screens" if call.args.live_view else None,
        keep=call.keep,
    )


@command("lexicon", "full-model", "once", "interval", "option", "memory", output=False)
def _watch(call: Call):
    """Score a raw topic and print each micro-batch and the full trend. Nothing persists after the run."""
    scratch_path = scratch_folder(call.spark, "watch").uri
    return scoring.console_scoring_job(
        call.messages(scratch_path),
        call.model(),
        f"{scratch_path}/output",
        f"{scratch_path}/checkpoint",
    )


@command("table", *_TOPIC_OPTIONS)
def _dashboard(call: Call):
    """Stream the scored topic to the dashboard's panels."""
    return dashboard.dashboard_job(
        call.messages(), *call.locations, view=call.args.table
    )


@command(*_SYSTEM_OPTIONS, *_STREAM_OPTIONS)
def _news_system(call: Call):
    """Run the ingest, scoring and dashboard jobs together."""
    return system.news_system_job(
        call.payloads(),
        call.model(),
        *call.locations,
        broker=call.args.broker,
        with_trend=True,
        topic_options=call.options,
        table_name=call.args.table,
        search=call.search,
        keep=call.keep,
    )


@command(*_SYSTEM_OPTIONS, *_STREAM_OPTIONS)
def _keyword_news(call: Call):
    """Stream articles matching a keyword and language to a catalog table (defaults: technology, en, news_sentiment)."""
    return system.keyword_news_job(
        call.payloads(),
        call.model(),
        *call.locations,
        table_name=call.args.table or system.TABLE,
        search=feed.Search(
            call.args.keyword or feed.DEFAULT_KEYWORD,
            call.args.language or feed.DEFAULT_LANGUAGE,
        ),
        broker=call.args.broker,
        topic_options=call.options,
        keep=call.keep,
    )


@command("lexicon", "full-model", "broker", "table", *_TOPIC_OPTIONS)
def _deliver(call: Call):
    """Stream a table of articles and publish, score, store and count each exactly once, even if redelivered."""
    topic_root = call.args.broker or call.args.output
    topics = (
        call.topic(f"{topic_root}/{name}")
        for name in (system.RAW_TOPIC, system.SCORED_TOPIC)
    )
    articles = call.stream("raw_articles")
    return delivery.delivery_job(
        articles,
        call.model(),
        *topics,
        *call.locations,
        call.args.table,
        call.args.memory,
    )


@command(*_TOPIC_OPTIONS)
def _intake(call: Call):
    """Stream a Kafka topic, or a Parquet archive of its records, to a folder topic, deduplicated and in order."""
    inbox = FolderTopic(call.spark, call.args.output)
    return intake_job(
        call.records(stream=True), inbox, call.args.checkpoint, call.args.memory
    )


@command("stored", "table", *_TOPIC_OPTIONS)
def _repair_new(call: Call):
    """Run repair-table incrementally, on scored messages since the last run and the dates they affect."""
    table = call.scored_table(call.args.stored)
    return repair_job(call.messages(), table, *call.locations)


@command(*_TOPIC_OPTIONS)
def _log_messages(call: Call):
    """Stream a raw topic to a table, and log what each batch wrote."""
    return scoring.message_log_job(call.messages(), *call.locations)


@command(*_TOPIC_OPTIONS)
def _recent_articles(call: Call):
    """Maintain the latest 50 articles from the scored topic."""
    return dashboard.recent_articles_job(call.messages(), *call.locations)


@command(*_TOPIC_OPTIONS)
def _top_keywords(call: Call):
    """Maintain the top 50 headline keywords from a topic."""
    return trends.top_keywords_job(
        decode_messages(call.messages(), "title string"), *call.locations
    )


@command("parquet", *_STREAM_OPTIONS)
def _expiring_dedup(call: Call):
    """Stream feed responses to a table, deduplicating URLs with a one-day TTL."""
    responses = feed.decode_payloads(call.payloads(), "url", "title")
    return ingest.expiring_dedup_job(responses, *call.locations)


@command("table", *_STREAM_OPTIONS)
def _trend(call: Call):
    """Stream the scored table and maintain the full sliding-window trend."""
    return trends.trend_job(call.scored_stream(), *call.locations, view=call.args.table)


@command(*_STREAM_OPTIONS)
def _closed_trend(call: Call):
    """Stream the scored table and append each trend window once it has closed."""
    return trends.closed_windows_job(call.scored_stream(), *call.locations)


@command(*_STREAM_OPTIONS)
def _spike_alerts(call: Call):
    """Stream the scored table and detect hourly spikes in negative headlines."""
    return trends.spike_alerts_job(call.scored_stream(), *call.locations)


@command(*_STREAM_OPTIONS)
def _source_mood(call: Call):
    """Stream the scored table and track sentiment per source."""
    return trends.source_mood_job(call.scored_stream(), *call.locations)


@command("keywords", *_STREAM_OPTIONS)
def _topic_trend(call: Call):
    """Stream the scored table and maintain an hourly trend per topic."""
    keywords = call.table("topic_keywords", call.args.keywords)
    return trends.topic_trend_job(call.scored_stream(), keywords, *call.locations)


@command("table", "buckets", *_STREAM_OPTIONS)
def _trailer_totals(call: Call):
    """Aggregate comment exports into per-trailer totals as they arrive."""
    lines = text_files.stream_export_lines(call.spark, call.args.input, call.options)
    return comments.trailer_totals_job(
        lines, *call.locations, call.args.buckets, call.args.table
    )


@command(*_STREAM_OPTIONS)
def _comment_bursts(call: Call):
    """Stream a table of comments and track bursts of activity per trailer."""
    return comments.comment_bursts_job(call.stream("trailer_comments"), *call.locations)


def parse(argv: Sequence[str] | None = None) -> argparse.Namespace:
    """Parse command-line arguments, exiting with a usage message if they are invalid."""
    parser = argparse.ArgumentParser(
        prog="moodwire", description="Sentiment jobs on news and comments."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="JOB")
    for name, (handler, options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for option in options:
            subparser.add_argument(f"--{option}", **OPTIONS[option])
    args = parser.parse_args(argv)
    for option in _INPUT_OPTIONS:
        if (
            "output" in args
            and (location := vars(args).get(option))
            and _is_under_folder(location, args.output)
        ):
            parser.error(
                f"--{option} must not lie inside the output, which a job may replace"
            )
    return args


def _is_under_folder(location: str, folder: str) -> bool:
    return PurePosixPath(location).is_relative_to(folder)


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Execute a parsed command. Batch jobs run immediately; streaming jobs use the requested run mode."""
    handler, _ = COMMANDS[args.command]
    job = handler(call := Call(spark, args))
    if not isinstance(job, StreamJob):
        return
    if call.receiving:
        job = call.receiving.then(job)
    if vars(args).get("show"):
        job.result().show(_SHOWN_ROWS, truncate=False)
    elif args.once:
        job.catch_up()
    else:
        job.run(args.interval)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the ``moodwire`` CLI."""
    args = parse(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("moodwire").setLevel(logging.INFO)
    run(create_session(), args)
