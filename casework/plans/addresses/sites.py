"""Property clusters: accounts that share addresses due to renumbering, flats or close neighbours."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import explode_outer

from casework.operators.components import connected_components
from casework.operators.joins import lookup_join
from casework.operators.lineage import materialize_to_parquet
from casework.operators.timeline import count_later_violations
from casework.plans.outcomes import get_resolved_addresses, with_account
from casework.schemas import ACCOUNT, ADDRESS, ADDRESS_CACHE, REQUEST_ID, REQUEST_TIME
from casework.sources.lookups import read_responses, with_candidates
from casework.sources.warehouse import read_state, read_stored


def property_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts into clusters, each identified by its lexicographically smallest account.

    An address links its cached account and every candidate account the lookup service has ever
    returned for it. Each connected component of the resulting graph is one cluster.
    """
    cache = read_stored(spark, data_dir, ADDRESS_CACHE)
    candidates = with_candidates(read_responses(spark, data_dir))
    candidates = candidates.select(
        ADDRESS, explode_outer("candidates").alias(ACCOUNT)
    ).dropna()
    links = materialize_to_parquet(
        get_resolved_addresses(cache)
        .unionByName(candidates)
        .withColumnRenamed(ACCOUNT, "node")
    )
    # Linking each account to its address's smallest gives the same components as linking all pairs.
    min_accounts = links.groupBy(ADDRESS).agg(F.min("node").alias("other"))
    clusters = connected_components(
        links.select("node").distinct(), lookup_join(links, min_accounts, ADDRESS)
    )
    return clusters.toDF(ACCOUNT, "cluster_id", "cluster_size")


def cluster_violation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each request's later violations at both account and cluster level.

    The cluster count includes violations recorded under a renumbered or neighbouring account.
    """
    requests, cache, violations = read_state(spark, data_dir)
    clusters = materialize_to_parquet(
        property_clusters(spark, data_dir).drop("cluster_size")
    )
    requests = with_account(
        requests, lookup_join(cache, clusters, ACCOUNT, how="inner")
    )
    requests = requests.select(REQUEST_ID, ACCOUNT, "cluster_id", REQUEST_TIME)
    account_counts = count_later_violations(
        requests, violations, "account_violations"
    ).drop(ACCOUNT)
    clustered_violations = lookup_join(violations, clusters, ACCOUNT, how="inner")
    cluster_counts = count_later_violations(
        account_counts, clustered_violations, "cluster_violations", key="cluster_id"
    )
    return cluster_counts.drop(REQUEST_TIME)
