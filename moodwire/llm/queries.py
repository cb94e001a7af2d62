"""Audit queries for a corpus, a directory of Parquet tables such as ``documents.parquet``.

Each query runs one operator over a full table. Large outputs are summarized as counts and digests,
which are enough to compare two runs or two tools.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodwire import workspace
from moodwire.llm import (
    boilerplate,
    licences,
    packing,
    pii,
    quality_classifier,
    quality_rules,
    simhash,
    vector_search,
)
from moodwire.llm.byte_bpe import BytePairTokenizer
from moodwire.llm.prefix_table import Vocabulary

BYTE_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1


def table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read a corpus table, repartitioning small inputs so that all cores are used."""
    path = f"{corpus_dir}/{name}.parquet"
    return workspace.repartition_if_small(spark.read.parquet(path), path)


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def is_held_out() -> Column:
    """Return a predicate for the 25% of documents held out from classifier training."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def train_classifier(
    spark: SparkSession, corpus_dir: str
) -> quality_classifier.RuleEnsemble:
    """Train the quality classifier on the corpus labels, excluding the holdout set."""
    labels = table(spark, corpus_dir, "labels").filter(~is_held_out())
    return quality_classifier.train(table(spark, corpus_dir, "documents"), labels)


def nearest_embeddings(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the 5 nearest neighbours of every 50th vector by quantized inner product."""
    quantized = vector_search.quantize("embedding", 256).alias("embedding")
    vectors = table(spark, corpus_dir, "embeddings").select("vec_id", quantized)
    return vector_search.search(vectors.filter(F.col("vec_id") % 50 == 0), vectors, k=5)


NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)::BIGINT) AS v
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id,
        coalesce(list_sum(list_transform(list_zip(q.v, c.v), lambda p: p[1] * p[2])), 0) AS score
    FROM vectors q JOIN vectors c ON q.vec_id != c.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER best)::INTEGER AS rank, vec_id, score::BIGINT AS score
FROM scores
WINDOW best AS (PARTITION BY query_id ORDER BY score DESC, vec_id)
QUALIFY rank <= 5
"""


def personal_data(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's PII spans, plus span counts and a digest for the base kinds."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("pii", lambda span: span["kind"].isin(*kinds))

    return pii.detect(table(spark, corpus_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in pii.BASE_KINDS
        ),
        F.sha2(pii.format_spans(filter_spans(*pii.BASE_KINDS)), 256).alias(
            "base_sha256"
        ),
        pii.format_spans("pii").alias("spans"),
    )


def near_duplicates(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the minimum ID in its near-duplicate group."""
    groups = simhash.find_duplicate_groups(table(spark, corpus_dir, "documents"))
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def without_boilerplate(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's text with its source's boilerplate lines removed."""
    docs = table(spark, corpus_dir, "documents").select("doc_id", "source", "text")
    return boilerplate.drop_frequent_lines(docs, count_column="n_dropped_lines")


WITHOUT_BOILERPLATE_SQL = rf"""
WITH lines AS (
    SELECT *, regexp_replace(line, '^[ \t-\r]+|[ \t-\r]+$', '', 'g') AS trimmed
    FROM (
        SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
        FROM (SELECT *, string_split(text, chr(10)) AS parts FROM documents)
    )
), sites AS (
    SELECT source, count(*) AS total FROM documents GROUP BY source
), judged AS (
    SELECT doc_id, line, place,
        count(DISTINCT doc_id) OVER (PARTITION BY lines.source, trimmed) AS pages,
        trimmed != '' AND pages >= {boilerplate.MIN_PAGES}
            AND pages / total > {boilerplate.MAX_RATIO} AS dropped
    FROM lines JOIN sites ON lines.source IS NOT DISTINCT FROM sites.source
), rebuilt AS (
    SELECT doc_id, count(*) FILTER (dropped) AS n_dropped_lines,
        coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '') AS text
    FROM judged GROUP BY doc_id
)
SELECT doc_id, source, rebuilt.text, coalesce(n_dropped_lines, 0) AS n_dropped_lines
FROM documents LEFT JOIN rebuilt USING (doc_id)
"""


def quality_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's basic counts and whether it passes the base rules and tree model."""
    docs = table(spark, corpus_dir, "documents")
    forest = quality_rules.train(docs, table(spark, corpus_dir, "labels"))
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    scored_docs = quality_rules.assess(docs, forest)
    return scored_docs.select(
        "doc_id", *count_columns, "base_failed", "kept", "tree_score"
    )


def packed_pieces(
    spark: SparkSession, corpus_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in the training sequences, with a checksum."""
    docs = table(spark, corpus_dir, "documents")
    pieces = packing.pack_documents(
        docs, tokenizer_file(PACKING_TOKENIZER, tokenizer_dir), END_OF_DOCUMENT
    )
    crc = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", crc, "doc_tokens", "sequence_id", "offset"
    )


def token_round_trip(
    spark: SparkSession, corpus_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token IDs and decoded text."""
    bpe = BytePairTokenizer(
        spark, Vocabulary.read(tokenizer_file(BYTE_VOCABULARY, tokenizer_dir))
    )
    docs = table(spark, corpus_dir, "documents").select(
        "doc_id", bpe.round_trip("text").alias("trip")
    )
    return docs.select("doc_id", "trip.*").select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    docs = table(spark, corpus_dir, "documents")
    return quality_classifier.score(docs, train_classifier(spark, corpus_dir)).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= quality_classifier.MIN_SCORE).cast("int").alias("predicted"),
    )


def document_licences(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the known licences matching each document's full text, paragraphs or lines."""
    return licences.detect_licences(
        table(spark, corpus_dir, "documents"), licences.build_catalogue(spark)
    )
