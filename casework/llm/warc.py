"""Distributed reader and writer for web pages stored as dictionary-compressed WARC archives.

Each record is a separate Zstandard frame to allow random access. Small frames compress poorly
without a shared dictionary, so one is trained on the records and stored at the start of each
archive.
"""

import re
from datetime import UTC, datetime
from itertools import chain
from math import ceil
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    length,
    lit,
    make_valid_utf8,
    md5,
    nullif,
    regexp_replace,
    sha1,
    struct,
    substring,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from casework.llm.rows import bounded_sample, deduplicate_by_key
from casework.llm.tasks import SLICE_BYTES, Batches, map_batches
from casework.llm.warc_format import (
    Record,
    decode_record,
    encode_dictionary_frame,
    encode_record,
    read_frames,
)
from casework.operators.joins import lookup_join
from casework.operators.lineage import materialize_to_parquet
from casework.sources.files import HadoopFiles

# Sampled payloads are truncated to this size for dictionary training.
TRAINING_BYTES = 16 * 1024

_MIN_TRAINING_RECORDS = 64
_BUFFER_BYTES = 1024 * 1024
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "record_id": pa.string(),
        "url": pa.string(),
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
        "payload": pa.binary(),
        "refers_to": pa.string(),
        "refers_to_url": pa.string(),
    }
)


def write_warc(
    pages_df: DataFrame,
    output_dir: str,
    captured_at: datetime,
    min_revisit_bytes: int = 1_000,
    dictionary_bytes: int = 110 * 1024,
    sample_size: int = 2_000,
    compression_level: int = 6,
) -> int:
    """Archive pages (``page_id``, ``url``, ``html``) to a new directory; return the record count.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the highest page ID gets
    the response record and the others get revisit records. Null HTML becomes an empty payload, and
    payload size is unlimited. A null or empty URL defaults to the record ID. Page IDs are handled
    by ``deduplicate_by_key``. Empty input produces no archives.

    Each task writes one archive to a temporary path and renames it on completion, so task retries
    do not duplicate records. The directory is readable once all tasks have finished.
    """
    files = HadoopFiles(pages_df.sparkSession)
    if files.exists(output_dir):
        raise FileExistsError(output_dir)
    output_dir = files.qualified(output_dir)
    pages_df = deduplicate_by_key(
        pages_df.select(col("page_id").cast("long"), "html", "url"), "page_id"
    )
    responses_df = _build_responses(pages_df)
    warc_date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    truncated_df = responses_df.withColumn(
        "payload", substring("payload", 1, TRAINING_BYTES)
    )
    sample = bounded_sample(
        truncated_df, "page_id", sample_size, pages_df.count()
    ).collect()
    dictionary = _train_dictionary(
        [encode_record(Record(*row), warc_date) for row in sample], dictionary_bytes
    )

    def write_partition(batches: Batches) -> Batches:
        if (first_batch := next(batches, None)) is None:
            return
        task = TaskContext.get()
        fs, path = _locate(output_dir)
        fs.create_dir(path)
        filename = f"part-{task.partitionId():05d}.warc.zst"
        temp_path = f"{path}/_{filename}.{task.taskAttemptId()}"
        zstd_dict = zstandard.ZstdCompressionDict(dictionary)
        compressor = zstandard.ZstdCompressor(
            compression_level, zstd_dict, write_checksum=True
        )
        record_count = 0
        with fs.open_output_stream(temp_path, None, _BUFFER_BYTES) as archive:
            archive.write(encode_dictionary_frame(dictionary))
            for batch in chain([first_batch], batches):
                for row in zip(*batch.to_pydict().values(), strict=True):
                    archive.write(
                        compressor.compress(encode_record(Record(*row), warc_date))
                    )
                record_count += len(batch)
        fs.move(temp_path, f"{path}/{filename}")
        yield pa.record_batch({"records": [record_count]})

    counts_df = map_batches(
        _with_revisits(responses_df, min_revisit_bytes), write_partition, "records long"
    )
    total_records = counts_df.agg(zeroifnull(F.sum("records"))).first()[0]
    files.write_text(f"{output_dir}/_SUCCESS", "")
    return total_records


def read_warc(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read a completed ``write_warc`` directory into a DataFrame with the fields of ``Record``.

    Archives of any size are streamed, and every response is validated against its digest.
    """
    if not HadoopFiles(spark).exists(f"{input_dir}/_SUCCESS"):
        raise FileNotFoundError(f"{input_dir} holds no finished archives")

    def to_record_batch(records: list[Record]) -> pa.RecordBatch:
        return pa.RecordBatch.from_struct_array(
            pa.array(records, pa.struct(_RECORD_SCHEMA))
        )

    def read_partition(batches: Batches) -> Batches:
        buffer, buffered_bytes = [], 0
        for uri in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
            fs, path = _locate(uri)
            with fs.open_input_stream(path, None, _BUFFER_BYTES) as archive:
                for frame in read_frames(archive):
                    buffer.append(decode_record(frame))
                    if (buffered_bytes := buffered_bytes + len(frame)) >= SLICE_BYTES:
                        yield to_record_batch(buffer)
                        buffer, buffered_bytes = [], 0
        yield to_record_batch(buffer)

    files_df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc.zst")
        .load(input_dir)
    )
    return map_batches(
        files_df.select("path"),
        read_partition,
        from_arrow_schema(_RECORD_SCHEMA).simpleString(),
    )


def resolve_revisits(records_df: DataFrame, *columns: str) -> DataFrame:
    """Fill each revisit's ``columns`` and ``response_page_id`` from the response it refers to."""
    responses_df = records_df.where("refers_to IS NULL").select(
        col("record_id").alias("refers_to"),
        col("page_id").alias("response_page_id"),
        *columns,
    )
    revisits_df = records_df.where("refers_to IS NOT NULL").drop(*columns)
    resolved_df = lookup_join(revisits_df, responses_df, "refers_to")
    return records_df.where("refers_to IS NULL").unionByName(
        resolved_df, allowMissingColumns=True
    )


def to_arrow_uri(hadoop_uri: str) -> str:
    """Convert a Hadoop URI for Arrow: percent-encode it and map ``s3a`` and ``s3n`` to ``s3``."""
    return quote(re.sub(r"^s3[an]:", "s3:", hadoop_uri), safe="/:@")


def _build_responses(pages_df: DataFrame) -> DataFrame:
    payload = coalesce("html", lit("")).cast("binary")
    record_id = _record_id("page_id")
    return pages_df.select(
        "page_id",
        record_id.alias("record_id"),
        coalesce(nullif(make_valid_utf8("url"), lit("")), record_id).alias("url"),
        sha1(payload).alias("payload_digest"),
        length(payload).cast("long").alias("payload_bytes"),
        payload.alias("payload"),
        lit(None).cast("string").alias("refers_to"),
        lit(None).cast("string").alias("refers_to_url"),
    )


def _record_id(page_id_col: str) -> Column:
    """Build a name-based UUID so that a page's record ID is deterministic across retries."""
    digest = md5(concat(lit("page:"), col(page_id_col).cast("string")))
    return regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.*)", "urn:uuid:$1-$2-3$3-8$4-$5"
    )


def _with_revisits(responses_df: DataFrame, min_bytes: int) -> DataFrame:
    """Convert responses with duplicate payloads to revisit records.

    Duplicates are detected from digests alone. Payloads are shuffled by page ID, so heavily
    duplicated payloads do not cause skew.
    """
    eligible_df = responses_df.where(col("payload_bytes") >= min_bytes)
    digests_df = materialize_to_parquet(
        eligible_df.select("payload_digest", "page_id", "url")
    )
    canonical_df = digests_df.groupBy("payload_digest").agg(
        F.max(struct("page_id", "url")).alias("holder"), count("*").alias("copies")
    )
    duplicates_df = lookup_join(
        digests_df, canonical_df.where("copies > 1"), "payload_digest", how="inner"
    )
    revisits_df = duplicates_df.where("page_id != holder.page_id").select(
        "page_id",
        _record_id("holder.page_id").alias("refers_to"),
        col("holder.url").alias("refers_to_url"),
    )
    return (
        responses_df.drop("refers_to", "refers_to_url")
        .join(materialize_to_parquet(revisits_df), "page_id", "left")
        .withColumn("payload", when(col("refers_to").isNull(), col("payload")))
        .select(*Record._fields)
    )


def _train_dictionary(samples: list[bytes], dictionary_bytes: int) -> bytes:
    """Train a Zstandard dictionary, repeating the samples if there are too few to train on."""
    samples = samples or [b"WARC/1.1\r\nWARC-Type: response\r\n"]
    training_samples = samples * ceil(_MIN_TRAINING_RECORDS / len(samples))
    return zstandard.train_dictionary(
        dictionary_bytes, training_samples, k=1_024, d=8
    ).as_bytes()


def _locate(hadoop_uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(to_arrow_uri(hadoop_uri))
