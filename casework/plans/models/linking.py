"""Fuzzy-match otherwise unresolved addresses to their most likely property.

An address is tokenised into *match keys*: its house number paired with each of its fragments
(words, prefixes and suffixes). Unlike the full string, some fragments still match despite typos and
extra text. Resolved addresses are used to learn which accounts each key maps to and a reliability
weight for each fragment. An unresolved address is then linked by a weighted vote over its keys.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    concat,
    explode_outer,
    lit,
    regexp_extract,
    regexp_extract_all,
    struct,
    upper,
    when,
)

from casework.functions.addresses import clean_address
from casework.functions.rules import has_account, total
from casework.operators.joins import lookup_join
from casework.operators.lineage import materialize_to_parquet
from casework.operators.one_edit import one_edit_join
from casework.plans.addresses.cleaning import get_failed_lookups
from casework.plans.outcomes import get_resolved_addresses
from casework.schemas import ACCOUNT, ADDRESS, ADDRESS_CACHE
from casework.sources.lookups import get_latest_lookup_results, read_responses
from casework.sources.warehouse import read_stored

HIGH_CONFIDENCE_THRESHOLD = 0.6
# Minimum confidence for suggesting an account. Reaching it requires at least this share of some
# match key, which bounds the candidates per key regardless of how many accounts have that key.
LOW_CONFIDENCE_THRESHOLD = 0.1
# Added to the confidence denominator so low-weight fragments such as ST cannot decide a link alone.
CONFIDENCE_SMOOTHING = 0.1

# Fragments: alphabetic words, their five-letter prefixes and suffixes, and ordinals such as 42ND.
_ORDINAL_PATTERN = r"\d+(?:ST|ND|RD|TH)\b"
_FRAGMENT_PATTERNS = (
    r"(?<![\p{L}\d])\p{L}+",
    r"(?<!\p{L})\p{L}{5}",
    r"\p{L}{5}(?!\p{L})",
    rf"(?<=\W){_ORDINAL_PATTERN}|\A{_ORDINAL_PATTERN}",
)
_MATCH_KEY = ("fragment", "number")


def link_unresolved_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a property for each address not resolved by cleaning or single-edit matching.

    Returns one row per such address in the cache or the responses. ``confidence`` ranges from 0 (no
    suggestion) to 1, and ``is_confident`` flags links that can be used without review. An
    intersection has no house number, so it only links to a resolved address for that intersection.
    """
    cache = read_stored(spark, data_dir, ADDRESS_CACHE).withColumnRenamed(
        ACCOUNT, "cached"
    )
    lookup_results = get_latest_lookup_results(read_responses(spark, data_dir))
    preferred_account = when(has_account(), col(ACCOUNT)).otherwise(col("cached"))
    addresses = materialize_to_parquet(
        lookup_results.join(cache, ADDRESS, "full").select(
            ADDRESS, preferred_account.alias(ACCOUNT)
        )
    )

    known_addresses = get_resolved_addresses(addresses).select(
        col(ADDRESS).alias("known")
    )
    cleaned = get_failed_lookups(addresses).withColumn("known", clean_address(ADDRESS))
    unmatched_after_cleaning = lookup_join(
        cleaned, known_addresses, "known", how="left_anti"
    ).drop("known")
    one_edit_matches = one_edit_join(
        get_failed_lookups(addresses), ADDRESS, known_addresses, "known"
    )
    return link_addresses(
        unmatched_after_cleaning.join(one_edit_matches, ADDRESS, "left_anti"),
        get_resolved_addresses(addresses),
    )


def link_addresses(addresses: DataFrame, resolved_addresses: DataFrame) -> DataFrame:
    """Link each address to its top-scoring account, using the match keys of resolved addresses.

    Confidence is the weighted share of the address's match keys that map to that account. Fragments
    not seen in any resolved address, such as added free text, get zero weight. However, an unseen
    ordinal or any unseen word in an intersection may indicate a different street, so it counts
    against the match at full weight.
    """
    key_counts = materialize_to_parquet(_count_keys_by_account(resolved_addresses))
    key_totals = materialize_to_parquet(_aggregate_key_counts(key_counts))
    shares = lookup_join(
        key_counts, key_totals.select(*_MATCH_KEY, "spellings"), *_MATCH_KEY
    ).select(*_MATCH_KEY, ACCOUNT, (col("count") / col("spellings")).alias("share"))
    may_be_street = col("fragment").rlike(_ORDINAL_PATTERN) | (col("number") == "")
    fragment_weight = coalesce("trust", when(may_be_street, 1.0), lit(0.0))
    weighted_keys = materialize_to_parquet(
        lookup_join(
            _extract_match_keys(addresses),
            _compute_fragment_weights(key_totals),
            "fragment",
        ).withColumn("trust", fragment_weight)
    )

    eligible_shares = shares.filter(col("share") >= LOW_CONFIDENCE_THRESHOLD)
    candidates = (
        lookup_join(weighted_keys, eligible_shares, *_MATCH_KEY)
        .select(ADDRESS, ACCOUNT)
        .distinct()
    )
    score = total(col("trust") * col("share")) / (F.sum("trust") + CONFIDENCE_SMOOTHING)
    candidate_keys = lookup_join(
        candidates.join(weighted_keys, ADDRESS), shares, *_MATCH_KEY, ACCOUNT
    )
    best_matches = (
        candidate_keys.groupBy(ADDRESS, ACCOUNT)
        .agg(F.round(score, 6).alias("confidence"))
        .groupBy(ADDRESS)
        .agg(F.max(struct("confidence", ACCOUNT)).alias("best"))
    )
    confidence = col("best.confidence")
    is_suggested = confidence >= when(
        _house_number() == "", HIGH_CONFIDENCE_THRESHOLD
    ).otherwise(LOW_CONFIDENCE_THRESHOLD)
    return best_matches.select(
        ADDRESS,
        when(is_suggested, col("best")[ACCOUNT]).alias(ACCOUNT),
        when(is_suggested, confidence).otherwise(0.0).alias("confidence"),
        (confidence >= HIGH_CONFIDENCE_THRESHOLD).alias("is_confident"),
    )


def _house_number() -> Column:
    return regexp_extract(upper(ADDRESS), rf"\A\W*(?!{_ORDINAL_PATTERN})(\d+)", 1)


def _extract_match_keys(addresses: DataFrame) -> DataFrame:
    """Explode each address into one row per distinct fragment, with its house number or ``''``."""
    upper_address = upper(ADDRESS)
    fragments = concat(
        *(
            regexp_extract_all(upper_address, lit(pattern), 0)
            for pattern in _FRAGMENT_PATTERNS
        )
    )
    return addresses.select(
        "*",
        _house_number().alias("number"),
        explode_outer(array_distinct(fragments)).alias("fragment"),
    )


def _count_keys_by_account(resolved_addresses: DataFrame) -> DataFrame:
    """Count addresses per match key and account; ``size`` is the account's total address count."""
    account_sizes = resolved_addresses.groupBy(ACCOUNT).agg(F.count("*").alias("size"))
    return (
        _extract_match_keys(lookup_join(resolved_addresses, account_sizes, ACCOUNT))
        .groupBy(*_MATCH_KEY, ACCOUNT, "size")
        .count()
    )


def _aggregate_key_counts(key_counts: DataFrame) -> DataFrame:
    """Count the addresses with each match key, as ``spellings``.

    The other columns count ordered address pairs where the first has the key and the second shares
    its key (``same_clue``), its account (``same_account``) or both (``same_both``).
    """
    count = col("count")
    return key_counts.groupBy(*_MATCH_KEY).agg(
        F.sum(count).alias("spellings"),
        (F.sum(count) * (F.sum(count) - 1.0)).alias("same_clue"),
        F.sum(count * (col("size") - 1.0)).alias("same_account"),
        F.sum(count * (count - 1.0)).alias("same_both"),
    )


def _compute_fragment_weights(key_totals: DataFrame) -> DataFrame:
    """Weight each fragment from 0 to 1 by how well it identifies a property, given a house number.

    The weight, ``trust``, is pairwise precision times recall. Precision (addresses sharing the
    fragment share an account) is low for ``ST``. Recall (addresses sharing an account share the
    fragment) is low for ``APT``. Street name fragments score well on both.
    """
    precision, recall = (
        (F.sum("same_both") + 1) / (F.sum(pair_count_col) + 2)
        for pair_count_col in ("same_clue", "same_account")
    )
    keys_with_house_number = key_totals.filter(col("number") != "")
    return keys_with_house_number.groupBy("fragment").agg(
        (precision * recall).alias("trust")
    )
