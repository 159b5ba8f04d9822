"""Queries that apply the operators, with production settings, to the tables in an input directory.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id,
quality), ``embeddings`` (vec_id, embedding) and ``pages`` (page_id, url, html), each stored as
``<name>.parquet``.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    asc_nulls_last,
    coalesce,
    col,
    crc32,
    floor,
    lit,
    sha2,
    size,
    transform,
    when,
    zeroifnull,
)

from casework.defaults import RUN_TIME
from casework.llm.embedding_dedup import find_near_duplicate_vectors
from casework.llm.language import fit_language_model
from casework.llm.license_templates import BASE_PHRASES, TEMPLATES
from casework.llm.licenses import scan_licenses
from casework.llm.line_dedup import dedup_lines
from casework.llm.minhash import MinHash, find_near_duplicates
from casework.llm.mixing import Mix, plan_mix, word_count
from casework.llm.packing import pack_documents
from casework.llm.quality import QualityModel, fit_quality_model
from casework.llm.rows import in_fold
from casework.llm.search import build_pivot_table
from casework.llm.warc import read_warc, resolve_revisits, write_warc
from casework.operators.lineage import new_checkpoint_path, materialize_to_parquet
from casework.operators.ordered import with_row_index

QUALITY_THRESHOLD = 0.3
TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's match count, duplicate group and keep flag at cosine 0.9."""
    return find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), threshold=0.9
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licenses, base phrase positions and highest span similarity."""

    def format_labels(spans: Column) -> Column:
        return array_join(array_sort(array_distinct(spans.label)), ",")

    base_template_ids = [TEMPLATES.index(phrase) for phrase in BASE_PHRASES]
    spans = col("spans")
    base_spans = F.filter(spans, lambda span: span.template.isin(base_template_ids))
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        size(base_spans).cast("long").alias("n_base"),
        array_min(base_spans.start).alias("first_word"),
        array_max(base_spans.start).alias("last_word"),
        format_labels(base_spans).alias("base_labels"),
        format_labels(spans).alias("labels"),
        zeroifnull(array_max(spans.similarity)).alias("score"),
    )


def minhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group at 0.85 similarity over three-word shingles."""
    minhash = MinHash(shingle_words=3, threshold=0.85)
    return find_near_duplicates(read_table(spark, data_dir, "documents"), minhash)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability of being good, holding out a fifth from training."""
    docs = read_table(spark, data_dir, "documents")
    score = train_quality_model(docs, data_dir).score("text")
    scored_df = docs.select(
        "doc_id", _is_quality_holdout().alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn(
        "predicted", (col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five matches for every fiftieth embedding, quantized in steps of 1/256."""

    def quantize(component: Column) -> Column:
        scaled = 256 * component.cast("double")
        return when(F.abs(scaled) < 2.0**62, floor(scaled))

    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", transform("embedding", quantize).alias("vector")
    )
    return build_pivot_table(vectors).search(vectors.filter("vec_id % 50 = 0"), k=5)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each chunk's location and checksum."""
    docs = read_table(spark, data_dir, "documents")
    return pack_training_documents(docs).drop("copy_id", "ids")


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold("doc_id", 4, 2)
    prediction = fit_language_model(docs.filter(~held_out)).predict("text")
    return docs.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("guess")
    ).select("doc_id", "held_out", col("guess.lang").alias("lang_pred"), "guess.score")


def curriculum_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and first position in the standard mix."""
    mix = plan_standard_mix(read_table(spark, data_dir, "documents"))
    usage_df = mix.draws.groupBy("doc_id").agg(
        F.sum("size").alias("taken"), F.min("position").alias("first_position")
    )
    return mix.documents.join(usage_df, "doc_id", "left").fillna({"taken": 0})


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pages to WARC archives, then read back and return each page's record metadata."""
    warc_dir = output_dir or new_checkpoint_path(spark, "warc")
    write_warc(read_table(spark, data_dir, "pages"), warc_dir, captured_at=RUN_TIME)
    records = materialize_to_parquet(
        read_warc(spark, warc_dir).drop("payload", "url", "refers_to_url")
    )
    return resolve_revisits(records, "payload_bytes", "payload_digest").select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        when(col("refers_to").isNull(), "response")
        .otherwise("revisit")
        .alias("record_type"),
        col("response_page_id").alias("refers_to"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's dropped boilerplate line count and a digest of the remaining text."""
    digest = sha2(coalesce("text", lit("")), 256).alias("kept_sha256")
    deduped_df = dedup_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return deduped_df.select("doc_id", "n_lines", "n_dropped", digest)


def train_quality_model(docs: DataFrame, data_dir: str) -> QualityModel:
    """Train the classifier on ``docs`` and the labels in ``data_dir``, excluding the holdout."""
    labels = read_table(docs.sparkSession, data_dir, "labels")
    return fit_quality_model(docs, labels.filter(~_is_quality_holdout()))


def plan_standard_mix(docs: DataFrame) -> Mix:
    """Plan a mix whose average source weights cycle through 1, 2, 3 in name order, nulls last.

    All weights start at 2 and move linearly to 0, 2 or 4, so higher-weighted sources are
    concentrated late in training.
    """
    ranked_df = with_row_index(
        docs.select("source").distinct(), [asc_nulls_last("source")], "rank"
    )
    weights = array(lit(2.0), 2.0 * (col("rank") % 3))
    doc_sizes_df = docs.select("doc_id", "source", word_count("text").alias("size"))
    return plan_mix(doc_sizes_df, ranked_df.select("source", weights.alias("weights")))


def pack_training_documents(
    docs: DataFrame, position: Column | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents with the standard tokenizer, loaded from ``$TOKENIZER_DIR`` by default."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return pack_documents(docs, tokenizer_path, END_ID, position=position).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "copy_id",
        "ids",
    )


def _is_quality_holdout() -> Column:
    return in_fold("doc_id", 5, 0)
