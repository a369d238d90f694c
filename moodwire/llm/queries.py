"""Named queries that run each corpus operator over its full input table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodwire.llm import (
    alignment,
    decontamination,
    encoders,
    jaccard,
    language,
    licenses,
    likelihood,
    periodic,
    pieces,
    quality,
    search,
    sharding,
    urls,
    warc,
)
from moodwire.llm.tables import read_table
from moodwire.session import overridden
from moodwire.sources.storage import materialize, scratch_folder

SHARDS = 16
# Nearest-neighbour search: the fixed-point scale, the stride between query ids, and the matches per query.
VECTOR_SCALE = 256
QUERY_STRIDE = 50
NEIGHBOURS = 5
# URL filter rules: verdict, host and path prefix.
URL_RULES = (
    urls.Rule(urls.ALLOW, "com", "/"),
    urls.Rule(urls.BLOCK, "example.com", "/en/"),
    urls.Rule(urls.ALLOW, "www.example.com", "/en/"),
    urls.Rule(urls.BLOCK, "net", "/es/"),
    urls.Rule(urls.BLOCK, "net", "/fr/"),
)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the quality rules and classifier."""
    docs = read_table(spark, data_dir, "documents")
    model = quality.train_quality_model(docs, read_table(spark, data_dir, "labels"))
    stat_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return quality.with_quality(docs, model).select(
        "doc_id", *stat_cols, "base_failed", "kept", "quality_probability"
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards of nearly equal byte size, split by text length, line count and script.

    All three dimensions derive from the text, so duplicates are co-located unless balancing requires a split.
    The k-d tree is built for a fixed shard count, so ``grown_shard`` is null.
    """
    text = F.coalesce("text", F.lit(""))
    size = F.octet_length(text).cast("long") + 1
    features_df = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (size / (F.length(text) + 1)).alias("bytes_per_char"),
        (F.octet_length(text) - F.octet_length(F.replace(text, F.lit("\n")))).alias(
            "line_breaks"
        ),
        size.alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    sharded_df = sharding.assign_shards(
        features_df,
        F.col("size"),
        ["bytes_per_char", "size", "line_breaks"],
        shards=SHARDS,
        group=F.col("text_crc32"),
    )
    balance_metric = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return sharded_df.select(
        "doc_id", "size", "text_crc32", balance_metric, "shard", "slot", grown_shard
    )


def dropout_piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's piece ids under 10% BPE dropout, and whether they decode to the original text."""
    encoded_df = pieces.with_piece_ids(
        read_table(spark, data_dir, "documents"), pieces.load_vocabulary()
    )
    return encoded_df.select("doc_id", "n_pieces", "round_trip", "piece_ids")


def markov_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under a Markov model trained on six of seven folds."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _is_in_fold(2, of=7)
    scores_df = likelihood.score_documents(
        docs, likelihood.train_markov_model(docs.filter(~held_out))
    )
    return scores_df.select(
        "doc_id", held_out.alias("held_out"), *scores_df.columns[1:]
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licence names each document mentions and the licence templates it matches.

    ``score`` is the highest span score, or 0 if there are no spans. Only a complete licence scores 1.
    """
    return licenses.with_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.size("mentions").cast("long").alias("n_base"),
        F.array_min("mentions.word").alias("first_word"),
        F.array_max("mentions.word").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct("mentions.label")), ",").alias(
            "base_labels"
        ),
        F.array_join("licenses", ",").alias("labels"),
        F.coalesce(F.array_max("spans.score"), F.lit(0.0)).alias("score"),
        F.size("spans").cast("long").alias("n_spans"),
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component, linking at Jaccard similarity >= 0.75 on five-word shingles."""
    return jaccard.near_duplicate_groups(read_table(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page to WARC archives and read the records back through the index."""
    archive_dir = scratch_folder(spark, "warc").uri
    records_df = warc.read_records(
        warc.write_archives(read_table(spark, data_dir, "pages"), archive_dir),
        archive_dir,
    )
    return records_df.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark items and highest match scores."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.with_contamination(docs, benchmark).select(
        "doc_id",
        "contaminated",
        F.size("leaks").cast("long").alias("n_items"),
        F.array_join(F.col("leaks.item_id").cast("array<string>"), ",").alias(
            "item_ids"
        ),
        F.coalesce(F.array_max("leaks.cosine"), F.lit(0.0)).alias("cosine"),
        F.coalesce(F.array_max("leaks.lcs_share"), F.lit(0.0)).alias("lcs_share"),
        F.array_contains("leaks.answer_found", True).alias("answer_found"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page by its matching URL rule, falling back to a model trained on rule-based labels."""
    pages = read_table(spark, data_dir, "pages")
    verdicts_df = urls.with_url_verdict(
        pages, urls.train_url_model(urls.label_by_rules(pages, URL_RULES)), URL_RULES
    )
    return verdicts_df.select(
        "page_id", "host", "path", "rule", "verdict", "block_probability"
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on two of three folds."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _is_in_fold(1, of=3)
    predictions_df = language.with_language(
        docs, language.train_language_model(docs.filter(~held_out))
    )
    return predictions_df.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def token_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each document's byte-level BPE and SentencePiece tokens, and report corpus-wide support for its links."""
    aligner = alignment.TokenAligner(
        encoders.load_byte_bpe(), encoders.load_sentencepiece()
    )
    notation_df = aligner.align(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), notation=True
    )
    digest = F.when(F.col("n_groups") > 0, F.sha2("notation", 256)).otherwise("")
    metric_cols = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
    with overridden(spark, alignment.SMALL_BATCHES_CONF):
        aligned_df = materialize(
            notation_df.withColumn("groups_sha256", digest).drop("text", "notation")
        )
        support_df = aligner.with_link_support(
            aligned_df, aligner.link_counts(aligned_df)
        )
        return materialize(support_df.select("doc_id", *metric_cols, "groups_sha256"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five other embeddings by inner product for every fiftieth id, with components quantized to 1/256."""
    vector = search.to_fixed_point(F.col("embedding"), VECTOR_SCALE)
    vectors_df = read_table(spark, data_dir, "embeddings").withColumn("vector", vector)
    matches_df = search.find_top_matches(
        vectors_df.filter(F.col("vec_id") % QUERY_STRIDE == 0), vectors_df, NEIGHBOURS
    )
    return matches_df.withColumnRenamed("match_id", "vec_id")


def periodic_run_report(docs: DataFrame) -> DataFrame:
    """Return each document's periodic run count, longest run, and digests of all runs and of the collapsed text."""
    runs = F.col("runs")
    # Runs are sorted by start and period, so ties on length resolve to the first in that order.
    longest = F.get(
        runs,
        F.array_position(runs["length"], F.array_max(runs["length"])).cast("int") - 1,
    )
    lines = F.transform(
        runs,
        lambda run: F.concat(
            F.concat_ws(",", run.start, run["length"], run.period), F.lit("\n")
        ),
    )
    return periodic.with_periodic_runs(docs).select(
        "doc_id",
        F.size(runs).cast("long").alias("n_runs"),
        *(longest[name].alias(name) for name in ("start", "length", "period")),
        F.call_function("div", 1000 * longest["length"], longest.period).alias(
            "exponent_milli"
        ),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def _is_in_fold(fold: int, of: int) -> Column:
    """Return whether the CRC32 of ``doc_id`` modulo ``of`` equals ``fold``. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(
        fold
    )
