"""Mixing sources by weights that change over the course of training. Built-in functions only.

The area under a source's schedule fixes its share of the budget. Its documents are laid end to end
in a hashed order, repeated as often as that share needs, and each is placed at the time when the
source's cumulative demand reaches it. No step holds the documents of a source, or all sources.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    concat,
    count_if,
    element_at,
    explode,
    get,
    greatest,
    least,
    lit,
    regexp_count,
    sequence,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from casework.llm.rows import deduplicate_by_key
from casework.operators.joins import lookup_join
from casework.operators.lineage import materialize_to_parquet
from casework.operators.ordered import running_sum, sweep


class Mix(NamedTuple):
    """A planned mix.

    ``documents`` has each ``doc_id`` with its ``size``, and its source's ``source_size`` and
    ``target``. ``draws`` has a row for each use of a document: ``doc_id``, ``size``, ``epoch``
    (from 0) and ``position``, the point in training, from 0 to 1.
    """

    documents: DataFrame
    draws: DataFrame


def word_count(text: str) -> Column:
    """The number of runs without ASCII white space; 0 for null."""
    return zeroifnull(regexp_count(text, lit(r"[^\x20\x09-\x0D]+"))).cast("long")


def plan_mix(
    sized: DataFrame,
    schedules: DataFrame,
    budget: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> Mix:
    """Draw ``budget`` times the total size from documents (``doc_id``, ``source``, ``size``).

    ``schedules`` gives each ``source`` its ``weights``: values at evenly spaced times from the
    start of training to its end, with straight lines between; a single value is constant. No source
    gives more than ``max_epochs`` times its size, and what it lacks is reshared by weight.

    Documents are never cut: one is drawn if its middle lies within the target, so a source misses
    its target by half a document at most. The result depends on the ids and the seed alone. Null is
    a source like any other. Documents of null or no size, and sources without a schedule, are not
    drawn. A null, negative or non-finite weight is 0. Ids follow ``one_per_id``.
    """
    size = greatest(col("size").cast("long"), lit(0)).alias("size")
    docs = deduplicate_by_key(
        materialize_to_parquet(sized.select("doc_id", size, _source_join_key())),
        "doc_id",
    )
    totals = docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = materialize_to_parquet(
        totals.join(_integrate_schedules(schedules), "source", "left")
    )
    sources = sources.withColumn(
        "target", _compute_target_size(sources, budget, max_epochs)
    )
    documents = lookup_join(
        docs, sources.select("source", "source_size", "target"), "source"
    )

    shuffled = [xxhash64(lit(seed), "doc_id"), "doc_id"]
    laid_out = sweep(
        docs.filter("size > 0"), ["source"], shuffled, {"before": running_sum("size")}
    )
    supplied = col("epoch") * col("source_size") + col("before") + col("size") / 2
    draws = (
        lookup_join(laid_out, sources, "source")
        .withColumn("epoch", explode(sequence(lit(0), lit(max_epochs - 1))))
        .filter(supplied < col("target"))
        .withColumn("demand", try_divide(supplied, "target") * col("weight"))
    )
    return Mix(
        documents.select("doc_id", "size", "source_size", "target"),
        _with_position(draws).select("doc_id", "size", "epoch", "position"),
    )


def sort_for_training(docs: DataFrame, draws: DataFrame) -> DataFrame:
    """Each document as often as it is drawn, range-sorted by position; ties go by id."""
    packed = docs.select("doc_id", struct("*").alias("document"))
    drawn = packed.join(draws.select("doc_id", "position"), "doc_id")
    return drawn.orderBy("position", "doc_id").select("document.*")


def _source_join_key() -> Column:
    """A stand-in for the source that is never null, so that plain joins find every source."""
    return coalesce(concat(lit("="), "source"), lit("")).alias("source")


def _integrate_schedules(schedules: DataFrame) -> DataFrame:
    """Add the ``areas`` under each schedule up to each of its values, and the whole ``weight``."""

    def cleaned(weight: Column) -> Column:
        return when((weight > 0) & (weight < float("inf")), weight).otherwise(0.0)

    given = transform(col("weights").cast("array<double>"), cleaned)
    at_least_two = when(F.size(given) == 1, concat(given, given)).otherwise(given)
    weights = col("weights")

    def area(weight: Column, place: Column) -> Column:
        total = aggregate(F.slice(weights, 1, place + 1), lit(0.0), lambda a, b: a + b)
        return (total - (weights[0] + weight) / 2) / (F.size(weights) - 1)

    return (
        schedules.filter(F.size("weights") > 0)
        .groupBy(_source_join_key())
        .agg(F.max(at_least_two).alias("weights"))
        .withColumn("areas", transform(weights, area))
        .withColumn("weight", element_at("areas", -1))
    )


def _compute_target_size(sources: DataFrame, budget: float, max_epochs: int) -> Column:
    """Raise the size per unit of weight until the sources that are not exhausted fill the budget.

    Every step exhausts at least one more source, and reads one row of totals.
    """
    weight = zeroifnull("weight")
    limit = col("source_size") * max_epochs
    level, exhausted = 0.0, None
    while True:
        is_exhausted = limit <= weight * level
        count, size, given, open_weight = sources.agg(
            count_if(is_exhausted),
            F.sum("source_size"),
            zeroifnull(F.sum(when(is_exhausted, limit))),
            F.sum(when(~is_exhausted, weight)),
        ).first()
        if count == exhausted or not open_weight:
            return least(weight * level, limit.cast("double"))
        level = max(level, (budget * size - given) / open_weight)
        exhausted = count


def _with_position(draws: DataFrame) -> DataFrame:
    """Find the time at which the area under the schedule equals ``demand``."""
    stretches = F.size("weights") - 1
    passed = F.size(F.filter("areas", lambda area: area <= col("demand")))
    stretch = col("stretch")
    start = get("weights", stretch)
    end = get("weights", stretch + 1)
    rest = (col("demand") - get("areas", stretch)) * stretches
    # The root of start * x + (end - start) * x² / 2 = rest, in a form that allows a flat stretch.
    reached = sqrt(greatest(start * start + 2 * (end - start) * rest, lit(0.0)))
    within = least(zeroifnull(try_divide(2 * rest, start + reached)), lit(1.0))
    return draws.withColumn("stretch", least(passed, stretches) - 1).withColumn(
        "position", (stretch + within) / stretches
    )
