"""Publish the request outcomes table for analysts.

The table is plain Parquet partitioned by month, so any tool can read it. Each publication is
written in full to a staging directory, then its partitions are renamed into place. Replaced
partitions are archived in the directory of the publication that replaced them.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from casework.functions.rules import has_account, is_open
from casework.operators.timeline import count_later_violations
from casework.plans.outcomes import request_month, with_account
from casework.schemas import ACCOUNT, SERVICE_REQUESTS, TableSpec
from casework.sources.files import HadoopFiles, VersionedFolders
from casework.sources.warehouse import Warehouse, read_state

MONTH = "request_month"

REQUEST_OUTCOMES = TableSpec(
    "request_outcomes",
    SERVICE_REQUESTS.key,
    {
        **SERVICE_REQUESTS.types,
        MONTH: "string",
        ACCOUNT: "string",
        "violation_count": "bigint",
        "is_validated": "boolean",
        "is_open": "boolean",
    },
)


def publish_request_outcomes(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    months: Sequence[str] = (),
) -> DataFrame:
    """Publish each request's account, violation count and flags, partitioned by month.

    By default all partitions are overwritten, and any without requests become empty. ``months``
    (as ``yyyy-MM``) limits the overwrite to those partitions, so if a request's month has changed,
    pass both the old and the new month. Returns the full published table.
    """
    requests, cache, violations = read_state(spark, data_dir)
    if months:
        requests = requests.filter(request_month().isin(*months))
    outcomes = count_later_violations(
        with_account(requests, cache, how="left"), violations, "later"
    ).select(
        *requests.columns,
        request_month(),
        ACCOUNT,
        when(has_account(), col("later")).alias("violation_count"),
        (col("later") > 0).alias("is_validated"),
        is_open().alias("is_open"),
    )
    root = Warehouse(spark, output_dir).root
    _publish_partitions(outcomes, root, months)
    return read_published(spark, root)


def read_published(
    spark: SparkSession, output_dir: str, months: Sequence[str] = ()
) -> DataFrame:
    """Read the current published table, optionally filtered to the given months."""
    paths = HadoopFiles(spark).matching(f"{output_dir}/{REQUEST_OUTCOMES.name}")
    df = (
        spark.read.schema(REQUEST_OUTCOMES.ddl)
        .parquet(*paths)
        .select(*REQUEST_OUTCOMES.columns)
    )
    return df.filter(col(MONTH).isin(*months)) if months else df


def _publish_partitions(outcomes: DataFrame, root: str, months: Sequence[str]) -> None:
    fs = HadoopFiles(outcomes.sparkSession)
    table_dir = f"{root}/{REQUEST_OUTCOMES.name}"
    publication_dir = VersionedFolders(
        outcomes.sparkSession, f"{root}/publications"
    ).next("published")
    staging_dir = f"{publication_dir}/staged"

    def list_months(directory: str) -> set[str]:
        return {
            path.rpartition("=")[2] for path in fs.matching(f"{directory}/{MONTH}=*")
        }

    # Rebalance so that a small partition gets one file and a large one is split across tasks.
    outcomes.hint("rebalance", MONTH).write.partitionBy(MONTH).parquet(staging_dir)
    stale_months = {
        month for month in list_months(table_dir) if not months or month in months
    }
    for month in stale_months - list_months(staging_dir):
        outcomes.drop(MONTH).limit(0).write.parquet(f"{staging_dir}/{MONTH}={month}")
    for month in sorted(list_months(staging_dir)):
        partition = f"{MONTH}={month}"
        if month in stale_months:
            fs.move(
                f"{table_dir}/{partition}", f"{publication_dir}/replaced/{partition}"
            )
        fs.move(f"{staging_dir}/{partition}", f"{table_dir}/{partition}")
