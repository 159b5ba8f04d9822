"""A five-stage pipeline that turns raw documents into training sequences.

Each stage takes a session, the previous stage's output and the input directory. All but the last
return exactly the columns of ``documents``. Texts of any length are processed in full, nulls in
``lang``, ``source`` and ``n_chars`` pass through, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, input_file_name, length, regexp_extract, when
from xxhash import xxh3_64_hexdigest

from casework.llm.line_dedup import dedup_lines
from casework.llm.minhash import find_near_duplicates
from casework.llm.mixing import sort_for_training
from casework.llm.queries import (
    QUALITY_THRESHOLD,
    train_quality_model,
    read_table,
    plan_standard_mix,
    pack_training_documents,
)
from casework.llm.rows import deduplicate_by_key
from casework.operators.lineage import new_checkpoint_path, scratch_scope
from casework.sources.files import VersionedFolders

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows rejected by the quality classifier, including all null and blank texts."""
    docs = docs.select(*COLUMNS)
    return docs.filter(
        train_quality_model(docs, sf_dir).score("text") >= QUALITY_THRESHOLD
    )


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many documents, and drop documents left blank as a result.

    Rows with a null id are dropped. For duplicate ids, the row that sorts highest is kept.
    """
    cleaned = dedup_lines(docs.select(*COLUMNS))
    is_changed = col("n_dropped") > 0
    n_chars = when(is_changed, length("text")).otherwise(col("original.n_chars"))
    return cleaned.filter(~is_changed | col("text").rlike(r"\S")).select(
        "doc_id", "text", "original.lang", "original.source", n_chars.alias("n_chars")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (0.8 similarity on five-word shingles).

    Null and blank texts are not clustered and are kept. Ids are handled as in ``drop_boilerplate``.
    """
    docs = deduplicate_by_key(docs.select(*COLUMNS), "doc_id")
    return docs.join(
        find_near_duplicates(docs).filter("NOT kept"), "doc_id", "left_anti"
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents to match source weights, and sort them in training order.

    Texts without words are never sampled. Ids are handled as in ``drop_boilerplate``.
    """
    docs = deduplicate_by_key(docs.select(*COLUMNS), "doc_id")
    return sort_for_training(docs, plan_standard_mix(docs).draws)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into sequences in training order, including duplicates and null ids or texts.

    The order is recovered from the part file numbers of the mixing stage's sorted output. Rows
    from any other source are treated as having the same position.
    """
    part = regexp_extract(input_file_name(), r"/part-(\d+)[^/]*$", 1).try_cast("long")
    return pack_training_documents(docs, position=part / max(len(docs.inputFiles()), 1))


STAGES = [
    ("quality", keep_good),
    ("line_dedup", drop_boilerplate),
    ("near_dedup", drop_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the stages on ``documents``, writing each result and reading it back for the next stage.

    A rerun with the same ``output_dir`` skips stages whose latest output was built from the same
    input file paths, so an interrupted run resumes and new files are still picked up. A stage's
    scratch data is released once its output is written.
    """
    output_dir = output_dir or new_checkpoint_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    label_files = read_table(spark, sf_dir, "labels").inputFiles()
    for name, stage in STAGES:
        versions = VersionedFolders(spark, f"{output_dir}/{name}")
        input_hash = xxh3_64_hexdigest(
            "\n".join(sorted(docs.inputFiles() + label_files)).encode()
        )
        if not any(latest.endswith(input_hash) for latest in versions.finished()[-1:]):
            with scratch_scope(spark):
                versions.write(stage(spark, docs, sf_dir).write, input_hash)
        docs = spark.read.parquet(versions.finished()[-1])
    return docs
