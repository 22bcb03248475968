"""Predefined corpus reports. Each takes a Spark session and a directory of input tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    sha1,
    sha2,
    sort_array,
)

from lapsewatch.llm import decontamination, mixing, repeats, simhash
from lapsewatch.llm.documents import null_to_empty, store
from lapsewatch.llm.insults import INSULTS, learn_insults
from lapsewatch.llm.languages import LanguageProfiles, identify_languages
from lapsewatch.llm.quality import QualityModel
from lapsewatch.llm.suffix_tree import SuffixTree
from lapsewatch.llm.token_counts import count_tokens
from lapsewatch.llm.warc.pages import archive_pages, restore_pages
from lapsewatch.sources import files
from lapsewatch.sources.tables import read_table, table_path
from lapsewatch.workspace import create_scratch_folder

SOURCE_WEIGHTS = (5, 2, 1)
CONTEXT_TOKENS = 1024


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality and flag the documents to keep for training.

    The quality model needs no labels. An optional ``labels`` table extends the insult lexicon.
    """
    docs = read_table(spark, data_dir, "documents")
    insults = INSULTS
    if files.exists(spark, table_path(data_dir, "labels")):
        insults = learn_insults(docs, read_table(spark, data_dir, "labels"))
    classified_df = QualityModel.fit(docs).classify(docs, insults=insults)
    return classified_df.select(
        "doc_id", "quality_score", "keep", "weak_label", "n_insults"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words sampled per document when source weights cycle through 5, 2 and 1."""
    docs = read_table(spark, data_dir, "documents")
    sizes = store(docs.select("doc_id", "source", mixing.count_words().alias("size")))
    weights = mixing.assign_cyclic_weights(sizes, SOURCE_WEIGHTS)
    plan = mixing.plan_mix(sizes, weights, size=col("size"))
    sampled_words = (col("size") * col("copies")).alias("taken")
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "rate",
        "copies",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each text's log probability under a suffix tree trained on 90% of the documents."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _is_in_fold(0, of=10)
    tree = SuffixTree.fit(docs.filter(~held_out))
    return tree.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(tree.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each text's duplicated byte count and a SHA-256 digest of the remaining bytes."""
    docs = read_table(spark, data_dir, "documents")
    spans = col("repeated_spans")
    removed_bytes = aggregate(
        spans, lit(0), lambda acc, span: acc + (span.end - span.start)
    )
    return repeats.find_repeats(docs).select(
        "doc_id",
        _byte_count(),
        removed_bytes.cast("long").alias("n_removed"),
        F.size(spans).cast("long").alias("n_spans"),
        sha2(repeats.bytes_outside_spans(spans), 256).alias("kept_sha256"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report benchmark contamination per document: exact matches and a count of near matches."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    exact_matches = F.filter("matches", lambda match: match.distance == 0)
    item_ids = sort_array(
        decontamination.matched_item_ids(exact_matches).cast("array<string>")
    )
    return decontamination.find_matches(docs, benchmark).select(
        "doc_id",
        decontamination.count_words().alias("n_words"),
        decontamination.count_covered_words(exact_matches).alias("n_hit"),
        F.size(item_ids).cast("long").alias("n_items"),
        sha2(array_join(item_ids, ","), 256).alias("items_sha256"),
        (F.size(exact_matches) > 0).alias("contaminated"),
        (F.size("matches") - F.size(exact_matches)).cast("long").alias("n_near"),
    )


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC archives, read them back and report the restored records."""
    archive_dir = create_scratch_folder(spark)
    archive_pages(read_table(spark, data_dir, "pages"), archive_dir)
    size = length("payload").cast("long")
    digest = sha1("payload")
    pages = restore_pages(spark, archive_dir, payload_bytes=size, payload_digest=digest)
    return pages.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens in each text and flag texts that exceed the context window."""
    counts_df = count_tokens(read_table(spark, data_dir, "documents"))
    over_limit = (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    return counts_df.select("doc_id", _byte_count(), "n_tokens", over_limit)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest ``doc_id`` in its near-duplicate cluster."""
    clusters = simhash.near_duplicate_classes(read_table(spark, data_dir, "documents"))
    return clusters.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each text's main language using profiles trained on two thirds of the documents."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _is_in_fold(1, of=3)
    return identify_languages(
        docs, LanguageProfiles.fit(docs.filter(~held_out))
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        col("lang_score").alias("score"),
        F.size("lang_spans").cast("long").alias("n_spans"),
    )


def _is_in_fold(fold: int, of: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _byte_count() -> Column:
    return octet_length(null_to_empty()).cast("long").alias("n_bytes")
