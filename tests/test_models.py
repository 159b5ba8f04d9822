"""Tests that models outperform simple baselines on held-out data."""

from datetime import date, datetime, timedelta
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    lower,
    pmod,
    regexp_replace,
    xxhash64,
)

from casework.catalog import JOB_GROUPS
from casework.defaults import AGENCY
from casework.plans.addresses.cache import pending_addresses, upsert_address_cache
from casework.plans.matching.counts import violation_counts_by_horizon
from casework.plans.models.forecast import forecast_daily_requests
from casework.plans.models.linking import link_addresses, link_unresolved_addresses
from casework.plans.models.lookup_failure import (
    predict_lookup_failure,
    screen_pending_addresses,
)
from casework.plans.models.segments import FEATURE_COLUMNS, segment_accounts
from casework.plans.models.validation import predict_validation, rank_open_requests
from casework.plans.outcomes import get_resolved_addresses
from casework.plans.reports.accounts import account_profile
from casework.schemas import ACCOUNT, ADDRESS, ADDRESS_CACHE, REQUEST_ID, REQUEST_TIME
from casework.sources.feeds import REQUESTS
from casework.sources.warehouse import read_stored
from tests.compare import (
    assert_results_equal,
    run_reference_sql,
    open_tables,
    sorted_rows,
)
from tests.made_up import at, make_lookup_body

NEW_YEAR = at("2025-01-01")

RECENT_VIOLATIONS_SQL = """
    SELECT service_request_id, count(cartodb_id) AS recent
    FROM service_requests
    JOIN address_cache c USING (address)
    LEFT JOIN code_violations v
           ON v.opa_account_num = c.opa_account_num AND casecreateddate < requested_datetime
          AND casecreateddate >= requested_datetime - INTERVAL 90 DAY
    GROUP BY service_request_id
"""


def roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    rank_sum = scores.rank()[labels].sum() - positives * (positives + 1) / 2
    return rank_sum / (positives * (len(labels) - positives))


def brier_score(probabilities: pd.Series | float, labels: pd.Series) -> float:
    return ((labels.astype(float) - probabilities) ** 2).mean()


@pytest.mark.parametrize("job", JOB_GROUPS["models"], ids=lambda job: job.__name__)
def test_models_handle_edge_case_and_empty_input(spark, job, awkward_dir, empty_dir):
    edge_case_result = job(spark, awkward_dir)
    empty_result = job(spark, empty_dir)
    assert empty_result.dtypes == edge_case_result.dtypes and empty_result.isEmpty()
    numeric_values = edge_case_result.toPandas().select_dtypes("number")
    assert len(numeric_values) > 0 and np.isfinite(numeric_values).all(axis=None)
    assert (numeric_values >= 0).all(axis=None)


def test_validation_model_outperforms_baselines_and_scores_consistently(
    spark, city_dir, output_dir
):
    requests = pd.read_parquet(f"{city_dir}/service_requests.parquet")
    labeled = requests.merge(
        run_reference_sql(violation_counts_by_horizon, city_dir).to_pandas()
    )
    training_rate = (labeled[labeled[REQUEST_TIME] < "2025-09-01"].after_30d > 0).mean()
    held_out = labeled[
        labeled[REQUEST_TIME].between("2025-10-01", "2025-12-01", inclusive="left")
    ]

    predictions = predict_validation(spark, city_dir, output_dir=output_dir).toPandas()
    scored = predictions.merge(held_out)
    assert len(scored) == len(predictions) == len(held_out)
    assert (scored.label == (scored.after_30d > 0)).all()
    assert brier_score(scored.probability, scored.label) < brier_score(
        training_rate, scored.label
    )
    with open_tables(city_dir) as database:
        scored = scored.merge(database.sql(RECENT_VIOLATIONS_SQL).df())
    assert roc_auc(scored.probability, scored.label) > roc_auc(
        scored.recent, scored.label
    )

    # Scoring a request as of its creation time must reproduce its held-out prediction.
    request = scored[scored.status == "Open"].iloc[0]
    as_of = request[REQUEST_TIME].to_pydatetime()
    ranked = rank_open_requests(
        spark, city_dir, output_dir=output_dir, as_of=as_of
    ).toPandas()
    probabilities = ranked.set_index(REQUEST_ID).probability
    assert probabilities[request[REQUEST_ID]] == pytest.approx(request.probability)
    open_requests = labeled[
        labeled.status.isin(["Open", "open"]) & (labeled[REQUEST_TIME] <= as_of)
    ]
    assert sorted(ranked[REQUEST_ID]) == sorted(open_requests[REQUEST_ID])
    by_account = ranked.groupby(ACCOUNT).probability
    assert by_account.size().max() > 1 and (by_account.nunique() == 1).all()


def test_validation_model_does_not_leak_future_data(spark, tables):
    def predict(*later_violations):
        data_dir = tables(
            service_requests=[
                (str(month), "Open", "ELM", at(f"2025-{month:02d}-15"))
                for month in range(1, 11)
            ],
            address_cache=[("ELM", "007", NEW_YEAR, NEW_YEAR)],
            code_violations=[(1, "007", at("2025-07-01")), (2, "007", at("2025-08-01"))]
            + [
                (3 + n, "007", at(timestamp))
                for n, timestamp in enumerate(later_violations)
            ],
        )
        return sorted_rows(predict_validation(spark, data_dir))

    ((_, baseline_prob, baseline_label),) = predict()
    ((_, updated_prob, updated_label),) = predict("2025-10-15 00:00:01", "2025-11-01")
    assert (baseline_label, updated_label) == (
        False,
        True,
    ) and updated_prob == pytest.approx(baseline_prob)
    with pytest.raises(ValueError, match="training labels"):
        predict_validation(spark, "", train_before=datetime(2025, 9, 2))


def test_lookup_failure_model_outperforms_baselines_and_scores_consistently(
    spark, city_dir, output_dir
):
    cache = pd.read_parquet(f"{city_dir}/address_cache.parquet")
    updated_cache = run_reference_sql(upsert_address_cache, city_dir).to_pandas()
    held_out = updated_cache[~updated_cache[ADDRESS].isin(cache[ADDRESS])]

    predictions = predict_lookup_failure(
        spark, city_dir, output_dir=output_dir
    ).toPandas()
    scored = predictions.merge(held_out)
    assert len(scored) == len(predictions) == len(held_out)
    assert (scored.failed == (scored[ACCOUNT].fillna("") == "")).all()
    cache_failure_rate = (cache[ACCOUNT].fillna("") == "").mean()
    assert brier_score(scored.probability, scored.failed) < brier_score(
        cache_failure_rate, scored.failed
    )
    regex_baseline = scored[ADDRESS].str.contains("^(?![0-9])|[a-z]")
    assert (
        roc_auc(scored.probability, scored.failed)
        > roc_auc(regex_baseline, scored.failed) + 0.1
    )

    screened = screen_pending_addresses(spark, city_dir, output_dir=output_dir)
    assert_results_equal(
        screened.select(ADDRESS), run_reference_sql(pending_addresses, city_dir)
    )
    joined = screened.toPandas().merge(predictions, on=ADDRESS)
    assert len(joined) > 0 and np.allclose(joined.probability_x, joined.probability_y)


@pytest.mark.parametrize("job", [rank_open_requests, screen_pending_addresses])
def test_scoring_trains_model_only_if_missing(spark, job, awkward_dir, output_dir):
    for _ in range(2):
        probabilities = (
            job(spark, awkward_dir, output_dir=output_dir).toPandas().probability
        )
        assert len(probabilities) > 0 and probabilities.between(0, 1).all()
    assert len(list(Path(output_dir).glob("models/*/*"))) == 1


def test_forecast_outperforms_recent_weekday_means(spark, city_dir):
    requests = REQUESTS.first_versions(REQUESTS.read(spark, city_dir), 2025, AGENCY)
    requests = requests.select("zipcode", REQUEST_TIME).fillna("").toArrow().to_pandas()
    daily_counts = requests.groupby(["zipcode", requests[REQUEST_TIME].dt.date]).size()
    recent = requests[
        requests[REQUEST_TIME].between("2025-10-06", "2025-11-03", inclusive="left")
    ]
    weekday_means = (
        recent.groupby(["zipcode", recent[REQUEST_TIME].dt.weekday]).size() / 4
    )

    rows = sorted_rows(forecast_daily_requests(spark, city_dir))
    assert (
        len(rows)
        == 28 * requests[requests[REQUEST_TIME] < "2025-11-03"].zipcode.nunique()
    )
    assert all(
        actual == daily_counts.get((zipcode, day), 0)
        for zipcode, day, _, actual in rows
    )
    error = sum(abs(forecast - actual) for _, _, forecast, actual in rows)
    assert error < sum(
        abs(weekday_means.get((z, d.weekday()), 0) - actual) for z, d, _, actual in rows
    )


def test_forecast_follows_trend_and_ignores_outlier(spark, tables):
    def get_baseline_count(day: date) -> int:
        return int(
            (300 if day.weekday() < 5 else 100)
            * 0.995 ** (day - date(2025, 11, 3)).days
        )

    days = [date(2025, 8, 1) + timedelta(n) for n in range(122)]
    request_dates = [day for day in days for _ in range(get_baseline_count(day))] + [
        date(2025, 10, 29)
    ] * 2000
    feed = [
        (n, NEW_YEAR, str(n), "", "", str(day), AGENCY)
        for n, day in enumerate(request_dates)
    ]
    rows = sorted_rows(forecast_daily_requests(spark, tables(request_feed=feed)))
    assert [row[2] for row in rows] == pytest.approx([row[3] for row in rows], rel=0.02)


def test_forecast_includes_zipcode_without_recent_requests(spark, tables):
    feed = [(1, NEW_YEAR, "1", "", "", "2025-03-05", AGENCY, "", "00101")]
    rows = sorted_rows(forecast_daily_requests(spark, tables(request_feed=feed)))
    assert len(rows) == 28 and all(0 < forecast < 0.01 for _, _, forecast, _ in rows)


def test_forecast_does_not_leak_future_data(spark, tables):
    def run_forecast(*later_requests):
        requests = [
            ("2025-10-28", None),
            ("2025-11-02T23:59:59", None),
            *later_requests,
        ]
        feed = [
            (n, NEW_YEAR, str(n), "", "", d, AGENCY, "", z)
            for n, (d, z) in enumerate(requests)
        ]
        return sorted_rows(forecast_daily_requests(spark, tables(request_feed=feed)))

    baseline = run_forecast()
    updated = run_forecast(("2025-11-03", ""), ("2025-11-03", "new area"))
    assert [row[:3] for row in baseline] == [row[:3] for row in updated]
    assert (
        updated[0][:2] == ("", date(2025, 11, 3))
        and [row[3] for row in updated] == [1] + [0] * 27
    )


def test_segments_are_compact_and_ordered_by_centroid(spark, city_dir):
    segmented = segment_accounts(spark, city_dir)
    profiles = run_reference_sql(account_profile, city_dir)
    assert_results_equal(
        segmented.drop("segment"), profiles.select([ACCOUNT, *FEATURE_COLUMNS])
    )

    accounts = segmented.toPandas()
    features = np.log1p(accounts[list(FEATURE_COLUMNS)])
    centroids = features.groupby(accounts.segment).mean()
    assert (
        list(centroids.index) == [0, 1, 2, 3, 4]
        and centroids.sum(axis=1).is_monotonic_increasing
    )
    sq_distances = ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assigned_sq_distances = sq_distances[np.arange(len(accounts)), accounts.segment]
    assert (assigned_sq_distances <= sq_distances.min(axis=1)).mean() > 0.99
    assert (
        assigned_sq_distances.sum()
        < 0.5 * ((features - features.mean()) ** 2).to_numpy().sum()
    )


@pytest.mark.parametrize("sizes", [[1, 1, 2], [*[1] * 50, 2, 200, 201, 202]])
def test_low_cardinality_input_yields_one_segment_per_distinct_point(
    spark, tables, sizes
):
    violations = [
        (1000 * a + n, str(a)) for a, size in enumerate(sizes) for n in range(size)
    ]
    segmented = segment_accounts(spark, tables(code_violations=violations))
    actual = sorted_rows(segmented.select("segment", "violations").distinct())
    assert actual == list(enumerate(sorted(set(sizes))))


def test_held_out_address_variants_link_to_correct_accounts(spark, city_dir):
    resolved_addresses = get_resolved_addresses(
        read_stored(spark, city_dir, ADDRESS_CACHE)
    )
    is_held_out = pmod(xxhash64(ADDRESS), lit(4)) == 0
    training = resolved_addresses.where(~is_held_out)
    # Add synthetic noise: lowercase the address, transpose two street name letters and append a note.
    misspelled = regexp_replace(lower(ADDRESS), r"([a-z]{6})([a-z])([a-z])", "$1$3$2")
    held_out = resolved_addresses.where(is_held_out).select(
        concat(misspelled, lit(" - gate by the st door")).alias(ADDRESS),
        col(ACCOUNT).alias("truth"),
    )
    links = (
        link_addresses(held_out.select(ADDRESS).distinct(), training)
        .join(held_out, ADDRESS)
        .toPandas()
    )
    is_correct = links[ACCOUNT] == links.truth
    is_linkable = links.truth.isin(training.toPandas()[ACCOUNT])
    assert is_linkable.sum() > 50 and is_correct[is_linkable].mean() > 0.9
    assert links.is_confident[is_linkable].mean() > 0.7
    assert is_correct[links.is_confident].mean() > 0.9


def test_links_only_addresses_unresolved_by_other_methods(spark, tables):
    cached = {
        "12 MAPLETON ST": "007",
        "12 MAPLETON ST APT 2": "007",
        "12 BIRCHWOOD ST": "009",
        "12 mapleton street": "",
        "12 MAPLETN ST": None,
        "14 MAPLETON ST": "",
        "14 Mapletno St, by the gate": "",
        "MAPLETON ST & FIR LN": "",
    }
    data_dir = tables(
        address_cache=[(*entry, NEW_YEAR, NEW_YEAR) for entry in cached.items()],
        lookup_responses=[
            (1, NEW_YEAR, "14 MAPLETON ST", 200, make_lookup_body("008")),
            (2, NEW_YEAR, "?", 404, None),
        ],
    )
    assert sorted_rows(
        link_unresolved_addresses(spark, data_dir).drop("confidence")
    ) == [
        ("14 Mapletno St, by the gate", "008", True),
        ("?", None, False),
        ("MAPLETON ST & FIR LN", None, False),
    ]


def test_linking_distinguishes_numbered_streets_and_intersections(spark):
    streets = ["22ND", "5TH", "6TH"]
    rows = [
        (f"{n} N {street} ST", f"{n}/{street}") for n in (12, 14) for street in streets
    ]
    resolved_addresses = spark.createDataFrame(
        [*rows, ("5TH ST & FIR LN", "corner")], [ADDRESS, ACCOUNT]
    )
    expected = {
        "12 N 5TH ST, by the gate": ("12/5TH", True),
        "12 N 42ND ST, by the gate": (None, False),
        "Fir Ln / 5th St": ("corner", True),
        "5TH ST & YEW RD": (None, False),
    }
    links = link_addresses(
        spark.createDataFrame([(address,) for address in expected], [ADDRESS]),
        resolved_addresses,
    )
    assert {
        row[0]: row[1:] for row in sorted_rows(links.drop("confidence"))
    } == expected
