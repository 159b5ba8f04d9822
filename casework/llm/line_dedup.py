"""Line-level deduplication across documents, backed by an incremental index.

The index is a set of sorted runs of line hashes. Each entry stores the number of documents that
contain the line and the largest of their IDs: the owner, which keeps the line. Each new batch is
sort-merge anti-joined with every run to skip known boilerplate whose owner would not change. The
remaining entries are written as a new run.
"""

import string
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_list,
    count_distinct,
    get,
    length,
    lit,
    pmod,
    posexplode,
    sequence,
    sha2,
    size,
    split,
    struct,
    substring,
    transform,
    translate,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from casework.llm.rows import deduplicate_by_key
from casework.llm.sorted_runs import SortedRunStore
from casework.operators.joins import lookup_join
from casework.operators.lineage import new_scratch_path, materialize_to_parquet
from casework.sources.files import StateFile

_ENTRY_SCHEMA = "key binary, documents long, owner long"
_KEY_BYTES = 16


@dataclass(frozen=True)
class BoilerplateRule:
    """Minimum length and document frequency for a line to count as boilerplate.

    Before lines are compared or measured, leading and trailing ASCII whitespace is trimmed and
    ASCII letters are lowercased.
    """

    min_length: int = 40
    min_documents: int = 5


class LineIndex:
    """Persistent index of the lines in all batches added to a directory.

    Short lines are not indexed and counts for known boilerplate are not kept up to date, so an
    index is only valid for the rule it was created with. Any other rule raises ``ValueError``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        rule: BoilerplateRule = BoilerplateRule(),
        fan_out: int = 3,
        buckets: int | None = None,
    ) -> None:
        rule_file = StateFile(spark, f"{path}/rule.json")
        if not (saved_rule := rule_file.read()):
            rule_file.write(**asdict(rule))
        elif BoilerplateRule(**saved_rule) != rule:
            raise ValueError(
                f"{path} was built with {BoilerplateRule(**saved_rule)}, not {rule}"
            )
        self.rule = rule
        self.runs = SortedRunStore(spark, path, _ENTRY_SCHEMA, fan_out, buckets)

    def ingest(self, batch_id: str, docs: DataFrame) -> DataFrame:
        """Index new documents and return them without boilerplate, based on all batches so far.

        An already indexed batch is cleaned but not added again, so interrupted jobs can be rerun.
        """
        docs = _prepare_documents(docs)
        lines = materialize_to_parquet(hash_lines(docs, self.rule))
        self.add(batch_id, lines)
        return self.clean(docs, lines)

    def add(self, batch_id: str, lines: DataFrame) -> None:
        """Index the output of ``hash_lines``. The documents must not appear in any other batch."""
        if self.runs.has(batch_id):
            return
        entries = lines.groupBy("key").agg(
            count_distinct("doc_id").alias("documents"), F.max("doc_id").alias("owner")
        )
        for run in self.runs.live():
            boilerplate = self._frequent(self.runs.read(run)).toDF(
                "known", "_", "keeper"
            )
            is_redundant = (col("key") == col("known")) & (
                col("owner") <= col("keeper")
            )
            entries = entries.join(boilerplate.hint("merge"), is_redundant, "left_anti")
        self.runs.add(batch_id, entries, _merged)

    def clean(self, docs: DataFrame, lines: DataFrame) -> DataFrame:
        """Remove boilerplate from already indexed documents, given their ``hash_lines`` output."""
        boilerplate = self._frequent(_merged(self.runs.read(*self.runs.live())))
        lines_to_drop = (
            lookup_join(
                lines,
                materialize_to_parquet(boilerplate.select("key", "owner")),
                "key",
                how="inner",
            )
            .filter("doc_id != owner")
            .groupBy("doc_id")
            .agg(collect_list("number").alias("dropped"))
        )
        keep_indices = array_except(sequence(lit(0), size("lines") - 1), "dropped")
        cleaned = array_join(transform(keep_indices, lambda i: get("lines", i)), "\n")
        return (
            docs.join(lines_to_drop, "doc_id", "left")
            .withColumn("lines", _split_lines())
            .select(
                "doc_id",
                when(col("dropped").isNull(), col("text"))
                .otherwise(cleaned)
                .alias("text"),
                size("lines").cast("long").alias("n_lines"),
                zeroifnull(array_size("dropped")).cast("long").alias("n_dropped"),
                "original",
            )
        )

    def _frequent(self, entries: DataFrame) -> DataFrame:
        return entries.filter(col("documents") >= self.rule.min_documents)


def dedup_lines(
    docs: DataFrame, rule: BoilerplateRule = BoilerplateRule(), batches: int = 4
) -> DataFrame:
    """Keep each boilerplate line only in the highest-ID document (``doc_id``, ``text``) with it.

    Returns ``doc_id``, the cleaned ``text``, ``n_lines`` before removal, ``n_dropped``, and the
    other input columns in the ``original`` struct. Documents are added to a new index in batches
    and cleaned at the end, so the number of batches does not affect the result.

    A null or empty text counts as one empty line and is returned unchanged. Repeats of a line
    within a document count once towards its document frequency and are all kept or all dropped.
    There is no limit on text length. Document IDs are deduplicated with ``deduplicate_by_key``.
    """
    spark = docs.sparkSession
    docs = _prepare_documents(docs)
    batch_col = pmod(xxhash64("doc_id"), batches)
    lines = materialize_to_parquet(
        hash_lines(docs, rule).withColumn("batch", batch_col), "batch"
    )
    index = LineIndex(spark, new_scratch_path(spark, "lines"), rule)
    for batch_id in range(batches):
        index.add(str(batch_id), lines.filter(col("batch") == batch_id))
    return index.clean(docs, lines)


def hash_lines(docs: DataFrame, rule: BoilerplateRule) -> DataFrame:
    """Hash each line that meets the rule's minimum length.

    Returns ``doc_id``, the zero-based line ``number`` and a 128-bit hash ``key``.
    """
    trimmed = btrim("line", lit(string.whitespace))
    lowercased = translate(trimmed, string.ascii_uppercase, string.ascii_lowercase)
    key = unhex(substring(sha2(lowercased, 256), 1, 2 * _KEY_BYTES))
    return (
        docs.select("doc_id", posexplode(_split_lines()).alias("number", "line"))
        .filter(length(trimmed) >= rule.min_length)
        .select("doc_id", "number", key.alias("key"))
    )


def _prepare_documents(docs: DataFrame) -> DataFrame:
    metadata = struct("*").dropFields("text").alias("original")
    return deduplicate_by_key(
        docs.select(col("doc_id").cast("long"), "text", metadata), "doc_id"
    )


def _split_lines() -> Column:
    return split(coalesce("text", lit("")), "\n")


def _merged(entries: DataFrame) -> DataFrame:
    aggregations = F.sum("documents").alias("documents"), F.max("owner").alias("owner")
    return entries.groupBy("key").agg(*aggregations)
