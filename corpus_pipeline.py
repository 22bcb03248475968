"""Pipeline that turns raw documents into a training mix in five checkpointed stages.

Run it as ``python corpus_pipeline.py DATA OUTPUT``, or under ``spark-submit``. ``DATA`` contains
``documents.parquet`` and ``benchmark.parquet``.

Every stage accepts any DataFrame with the ``documents`` columns, passes extra columns through, and
returns an empty result for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, octet_length, when

from lapsewatch.llm import decontamination, languages, mixing, repeats, simhash
from lapsewatch.llm.documents import store, temp_column_name
from lapsewatch.llm.queries import SOURCE_WEIGHTS
from lapsewatch.session import build_session
from lapsewatch.sources import files
from lapsewatch.sources.tables import read_table
from lapsewatch.workspace import create_scratch_folder, scratch_scope


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, have no letters, or are not mostly in one known language.

    Language profiles are fitted on the rows that have a ``lang``; if there are none, every row is
    dropped. Rows are classified by text only, so duplicates are all kept or all dropped.
    """
    return languages.filter_identified_languages(
        docs, languages.LanguageProfiles.fit(docs)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each cluster of exact and near duplicates.

    Null and empty texts count as duplicates of each other, and null ids sort last.
    """
    return simhash.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every passage that occurs more than once, and update ``n_chars`` for shortened texts.

    Documents left with no text, including duplicate rows, are dropped. Null and short texts are
    kept.
    """
    original_length_col = temp_column_name()
    deduped_df = repeats.remove_repeats(
        docs.withColumn(original_length_col, octet_length("text"))
    )
    is_shorter = octet_length("text") < col(original_length_col)
    n_chars = when(is_shorter, length("text")).otherwise(col("n_chars"))
    return deduped_df.withColumn("n_chars", n_chars).drop(original_length_col)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that contain a benchmark passage. Null and empty texts never match."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match the source weights, numbering each ``copy``.

    A null source is treated as a separate source. Texts without words are dropped, and duplicate
    rows are sampled the same number of times.
    """
    return mixing.mix(docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS))


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run the stages on ``documents``, each reading the materialised output of the previous one.

    Results are written to ``output/<stage>``, or to the cluster's shared scratch folder. If
    ``output`` already contains completed stages, the run resumes from the first incomplete one.
    """
    output = output or create_scratch_folder(spark)
    docs = read_table(spark, sf_dir, "documents")
    is_resuming = True
    for name, stage in STAGES:
        path = f"{output}/{name}"
        is_resuming = is_resuming and files.is_complete(spark, path)
        if not is_resuming:
            with scratch_scope(spark):
                store(stage(spark, docs, sf_dir), path)
            files.mark_complete(spark, path)
        docs = files.read_parquet_artifact(spark, path)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mix."
    )
    parser.add_argument(
        "data", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="the folder that gets a table for each stage")
    arguments = parser.parse_args()
    run(build_session(), arguments.data, arguments.output)
