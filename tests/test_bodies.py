"""Tests for parsing lookup responses and feed pages. The malformed bodies are synthetic."""

from casework.sources.feeds import REQUESTS, VIOLATIONS
from casework.sources.lookups import with_lookup_result, with_candidates
from casework.sources.pages import explode_pages
from tests.made_up import at, make_lookup_body

FOUND_BODY = make_lookup_body("007", "9")


def test_parses_account_and_lookup_status(spark):
    expected = {
        (200, FOUND_BODY): ("007", "found"),
        (399, f" {FOUND_BODY}\n"): ("007", "found"),
        (200, make_lookup_body(12)): ("12", "found"),
        (200, make_lookup_body(10**30)): (str(10**30), "found"),
        (200, make_lookup_body(-(10**38) - 1, 10**50)): (str(-(10**38) - 1), "found"),
        (200, make_lookup_body(f'\\" {10**20},')): (f'\\" {10**20},', "found"),
        (200, make_lookup_body(7).replace("7", "1" * 19 + ".0")): ("", "not_found"),
        (200, make_lookup_body(7).replace("7", "0." + "1" * 19)): ("", "not_found"),
        (200, make_lookup_body(None, "9")): (None, "not_found"),
        (200, make_lookup_body("")): ("", "not_found"),
        (200, make_lookup_body(12.0)): ("", "not_found"),
        (200, make_lookup_body(True)): ("", "not_found"),
        (200, make_lookup_body(["7"])): ("", "not_found"),
        (200, make_lookup_body()): ("", "not_found"),
        (200, FOUND_BODY.replace("[", "[{},")): ("", "not_found"),
        (200, FOUND_BODY.replace("features", "Features")): ("", "not_found"),
        (200, f"[{FOUND_BODY}]"): ("", "not_found"),
        (200, "null"): ("", "not_found"),
        (404, FOUND_BODY): ("", "not_found"),
        (404, "no such address"): ("", "not_found"),
        (400, FOUND_BODY): ("", "error"),
        (None, FOUND_BODY): ("", "error"),
        (200, None): ("", "error"),
    }
    malformed_bodies = [
        *(
            "",
            " ",
            FOUND_BODY[:-1],
            FOUND_BODY.replace('"', "'"),
            '{"a":NaN}',
            '{"a":01}',
            '{"a":"\t"}',
        ),
        *(
            FOUND_BODY + suffix
            for suffix in (" x", "]", "}", ",1", ",1]", FOUND_BODY, " // done")
        ),
        *(FOUND_BODY[:-1] + ",}", f"{{{10**20}:1}}", f"[0{10**20}]"),
    ]
    expected |= {(200, body): ("", "error") for body in malformed_bodies}
    cases = list(expected)
    responses = spark.createDataFrame(
        [(n, *case) for n, case in enumerate(cases)],
        "n int, http_status int, body string",
    )
    actual = {
        cases[row.n]: (row.opa_account_num, row.lookup_status)
        for row in with_lookup_result(responses).collect()
    }
    assert actual == expected


def test_candidates_are_distinct_strings_and_integers(spark):
    body = make_lookup_body("9", 9, "", None, 2.5, "007", {"a": 1}).replace(
        "[", "[null, 5, {},", 1
    )
    responses = spark.createDataFrame(
        [(200, body), (500, body)], "http_status int, body string"
    )
    assert [row.candidates for row in with_candidates(responses).collect()] == [
        ["9", "007"],
        None,
    ]


def collect_page_entries(spark, feed, status, body):
    pages = spark.createDataFrame(
        [(1, 1, at("2025-01-01"), 0, 9, status, body)], feed.pages.ddl
    )
    entries = explode_pages(pages, feed).select(
        "fault", "record_no", *feed.stored.columns[:2]
    )
    return [tuple(row) for row in entries.collect()]


def test_violation_ids_must_be_json_integers(spark):
    records = ",".join(
        f'{{"casecreateddate":null,"opa_account_num":{value},"cartodb_id":{value}}}'
        for value in ("5", '"5"', "5.0", "5e0", 2**63 - 1, 2**63)
    )
    assert collect_page_entries(spark, VIOLATIONS, 200, f'{{"rows":[{records}]}}') == [
        (None, 0, 5, "5"),
        (None, 1, None, "5"),
        (None, 2, None, None),
        (None, 3, None, None),
        (None, 4, 2**63 - 1, str(2**63 - 1)),
        (None, 5, None, str(2**63)),
    ]


def test_record_with_missing_field_invalidates_page(spark):
    valid_record = '{"service_request_id":1,"status":"\\u004fpen","address":null,"requested_datetime":""}'
    assert collect_page_entries(
        spark, REQUESTS, 500, f'{{"rows":[{valid_record}]}}'
    ) == [(None, 0, "1", "Open")]
    invalid_body = (
        f'{{"rows":[{valid_record},{valid_record.replace("address", "Address")}]}}'
    )
    assert collect_page_entries(spark, REQUESTS, 200, invalid_body) == [
        ("bad_record", None, None, None)
    ]
