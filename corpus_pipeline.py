"""Pipeline that turns raw documents into packed training data.

Each stage takes a SparkSession, the previous stage's output, and the corpus directory. All stages
except the last preserve their input columns, regardless of name. Every stage handles nulls, empty
and very long texts, duplicate rows and empty input.

Run it as ``spark-submit corpus_pipeline.py CORPUS OUTPUT``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodwire import workspace
from moodwire.llm import boilerplate, packing, pii, quality_classifier, queries, simhash
from moodwire.sources import folders


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter with a quality classifier trained on the corpus labels. Drops texts with no words."""
    return quality_classifier.filter_by_quality(
        docs, queries.train_classifier(spark, sf_dir)
    )


def drop_boilerplate_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove each source's boilerplate lines, keeping documents even if they become empty.

    Duplicate pages count once. Otherwise a frequently duplicated article would be removed as
    boilerplate before the next stage could deduplicate it to a single copy.
    """
    return boilerplate.drop_frequent_lines(docs, count_copies_once=True)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id document per near-duplicate group. Texts with no words form one group."""
    return simhash.drop_near_duplicates(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders. No documents are dropped, and null text stays null."""
    return pii.redact(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return packed sequence segments with token ids. Null text yields one end-of-document id."""
    tokenizer = queries.tokenizer_file(queries.PACKING_TOKENIZER)
    segments = packing.pack_documents(docs, tokenizer, queries.END_OF_DOCUMENT)
    return segments.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", drop_boilerplate_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("pii", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus documents.

    Each stage's output is materialized in shared storage, so losing an executor does not recompute
    earlier stages. An intermediate result is deleted as soon as the next one is written.
    """
    docs = queries.table(spark, sf_dir, "documents")
    store = workspace.IterationStore()
    for _, stage in STAGES:
        docs = store.save(stage(spark, docs, sf_dir))
    return docs


def write_stages(spark: SparkSession, corpus: str, output: str) -> dict[str, DataFrame]:
    """Like :func:`run`, but write each stage's result to ``<output>/<stage>`` and return them all.

    Writes are atomic and stages with existing output are skipped, so an interrupted job resumes
    after its last completed stage. Use a new output directory for a new corpus.
    """
    docs, results = queries.table(spark, corpus, "documents"), {}
    for name, stage in STAGES:
        path = f"{output}/{name}"
        folders.publish(
            spark,
            path,
            lambda staging_path: stage(spark, docs, corpus).write.parquet(staging_path),
        )
        docs = results[name] = spark.read.parquet(path)
    return results


def main(argv: list[str] | None = None) -> None:
    """Run or resume the pipeline, and print each stage's output row count."""
    parser = argparse.ArgumentParser(
        description="From raw documents to packed training data."
    )
    parser.add_argument(
        "corpus", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="folder for the result of each stage")
    options = parser.parse_args(argv)
    spark = SparkSession.builder.getOrCreate()
    for name, result in write_stages(spark, options.corpus, options.output).items():
        print(f"{name}: {result.count()} rows")


if __name__ == "__main__":
    main()
