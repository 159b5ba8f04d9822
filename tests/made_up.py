"""Input tables for tests. All addresses, accounts and malformed response bodies are synthetic."""

import json
import random
from datetime import UTC, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from casework import schemas
from casework.defaults import AGENCY

TABLE_SPECS = {
    spec.name: spec
    for spec in (
        schemas.REQUEST_FEED,
        schemas.VIOLATION_FEED,
        schemas.REQUEST_PAGES,
        schemas.VIOLATION_PAGES,
        schemas.LOOKUP_RESPONSES,
        schemas.SERVICE_REQUESTS,
        schemas.CODE_VIOLATIONS,
        schemas.ADDRESS_CACHE,
        schemas.STATUS_CHANGES,
    )
}

ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "timestamp": pa.timestamp("us", "UTC"),
}

STATUSES = ["Open", "Open", "open", "OPEN", "Open ", "Closed", "Closed", "", None]
ACCOUNTS = [
    "007",
    "7",
    " 007",
    "008",
    "009",
    "010",
    "011",
    "012",
    "013",
    "014",
    "015",
    "",
    None,
]
ADDRESSES = [
    *(f"{number} OAK ST" for number in range(2, 30)),
    *(
        "1 ELM ST",
        "1 elm street.",
        " 1\tELM\u00a0 ST ",
        "1 ELM  ST",
        "1 LEM ST",
        "1 ELM S",
    ),
    *(
        "1 ELM ST\U0001f3da",
        "1 ELM ST\uff21",
        "1 ELM STRAßE",
        "5 A+B*C%2F/~ ROAD",
        "",
        " ",
        ".",
    ),
]

# Response bodies that are neither a valid page nor a usable lookup result.
MALFORMED_BODIES = [
    None,
    "",
    "<html>",
    '{"rows":[{',
    "[]",
    "null",
    '{"rows":{}}',
    '{"rows":[]} x',
]


def at(iso_timestamp: str) -> datetime:
    return datetime.fromisoformat(iso_timestamp).replace(tzinfo=UTC)


def make_lookup_body(*accounts: object) -> str:
    features = [{"properties": {schemas.ACCOUNT: account}} for account in accounts]
    return json.dumps({"features": features})


def write_file(path: Path, table_name: str, rows: list[tuple]) -> None:
    """Write rows to a single Parquet file, filling missing trailing columns with nulls."""
    spec = TABLE_SPECS[table_name]
    schema = pa.schema({name: ARROW_TYPES[dtype] for name, dtype in spec.types.items()})
    records = [dict(zip(spec.columns, row, strict=False)) for row in rows]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    for name in TABLE_SPECS:
        write_file(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def make_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate rows from low-cardinality values so every kind of tie and boundary case occurs."""
    sampler = _SkewedSampler(seed)
    return {
        "request_feed": sampler.feed(sampler.request_delivery),
        "violation_feed": sampler.feed(sampler.violation_delivery),
        "request_pages": sampler.pages(
            schemas.SERVICE_REQUESTS, sampler.request_delivery
        ),
        "violation_pages": sampler.pages(
            schemas.CODE_VIOLATIONS, sampler.violation_delivery
        ),
        "lookup_responses": sampler.responses(),
        "service_requests": [
            (
                str(request_id),
                sampler.choice(STATUSES),
                sampler.address(),
                sampler.maybe(sampler.instant()),
            )
            for request_id in sampler.sample(range(250), 180)
        ],
        "code_violations": [
            (violation_id, sampler.account(), sampler.maybe(sampler.instant()))
            for violation_id in sampler.sample(range(-5, 250), 150)
        ],
        "address_cache": [
            (address, account, at("2025-01-01"), at("2025-02-01"))
            for address, account in (
                {
                    address: sampler.maybe(sampler.account(), 0.3)
                    for address in sampler.sample(ADDRESSES, 33)
                }
                | {
                    "1 ELM ST": "007",
                    "OAK ST & ELM ST": "",
                    "2 OAK ST - back door": None,
                }
            ).items()
        ],
        "status_changes": [
            (
                change_id,
                request_id,
                sampler.choice(STATUSES),
                sampler.maybe(sampler.instant()),
            )
            for change_id in sampler.sample(range(2000), 900)
            for request_id in [sampler.maybe(str(sampler.mostly(7, range(260))))]
        ],
    }


class _SkewedSampler(random.Random):
    """Generate skewed random data.

    A single hot ID, address, account, timestamp and download each make up about a third of values.
    """

    def maybe(self, value: object, null_rate: float = 0.07) -> object:
        return None if self.random() < null_rate else value

    def mostly(self, hot_value: object, other_values: list | range) -> object:
        return hot_value if self.random() < 1 / 3 else self.choice(other_values)

    def address(self) -> str | None:
        return self.maybe(self.mostly("1 ELM ST", ADDRESSES))

    def account(self) -> str | None:
        return self.mostly("007", ACCOUNTS)

    def instant(self) -> datetime:
        days = self.choice(
            [-20, 0, 7, 30, 31, 60, 90, 185, 275, 280, 305, 335, 365, 380]
        )
        micros = self.choice([0, 0, 0, 1, -1, 500_000])
        return self.mostly(
            at("2025-01-31"), [at("2025-01-01") + timedelta(days, 0, micros)]
        )

    def time_text(self) -> str | None:
        timestamp = self.instant()
        naive = timestamp.replace(tzinfo=None)
        tz = timezone(timedelta(minutes=self.choice([-300, 330, -30])))
        malformed = self.choice(
            ["2025-02-30", "2025-1-5", "2025", " 2025-03-01", "N/A", "", None]
        )
        formats = [
            f"{naive.isoformat()}Z",
            str(naive),
            timestamp.astimezone(tz).isoformat(),
        ]
        return self.choice([*formats * 3, str(naive.date()), malformed])

    def request_delivery(self) -> tuple:
        return (
            self.maybe(str(self.mostly(260, range(300)))),
            self.choice(STATUSES),
            self.address(),
            self.time_text(),
            self.choice([*[AGENCY] * 9, f"{AGENCY} ", "Streets", "", None]),
            self.choice(["Litter", "Noise", "", None]),
            self.choice(["00101", "00102", "", None]),
        )

    def violation_delivery(self) -> tuple:
        return (
            self.maybe(self.mostly(260, range(300))),
            self.account(),
            self.time_text(),
        )

    def feed(self, make_row) -> list[tuple]:
        download_times = [at("2025-01-05") + timedelta(weeks=8 * i) for i in range(8)]
        rows = [(3 * i, self.choice(download_times), *make_row()) for i in range(700)]
        rows += self.sample(rows, 50)
        return self.sample(rows, len(rows))

    def pages(self, spec: schemas.TableSpec, make_row) -> list[tuple]:
        def make_record() -> object:
            fields = dict(zip(spec.columns, make_row(), strict=False))
            if self.random() < 0.3:
                name = self.choice([*spec.columns, "extra", "Status", "a.b"])
                fields[name] = self.choice(
                    [17, "17", 17.0, 10**25, True, [1], {"rows": []}]
                )
            return self.choice(
                [*[fields] * 120, {}, None, 5, dict(list(fields.items())[1:])]
            )

        def make_body() -> str | None:
            if self.random() < 0.1:
                return self.choice(MALFORMED_BODIES)
            return json.dumps(
                {"rows": [make_record() for _ in range(self.choice([0, *[5] * 12]))]}
            )

        return [
            (
                page_id,
                self.mostly(1, range(30)),
                at("2025-06-01"),
                5 * self.randrange(4),
                5,
                self.choice([*[200] * 20, 304, 400, 500, None]),
                make_body(),
            )
            for page_id in self.sample(range(1000), 150)
        ]

    def responses(self) -> list[tuple]:
        def make_body() -> str | None:
            start = self.randrange(len(ACCOUNTS))
            edge_case_values = [7, 7.5, True, None, "", ["007"], {}, "099"]
            edge_case_bodies = [
                "{}",
                '{"features":null}',
                '{"features":[null,{"properties":null}]}',
            ]
            return self.choice(
                [
                    *[make_lookup_body(ACCOUNTS[start])] * 3,
                    make_lookup_body(*ACCOUNTS[start : start + 2]),
                    make_lookup_body(*self.sample(edge_case_values, 2)),
                    self.choice(MALFORMED_BODIES + edge_case_bodies),
                ]
            )

        rows = [
            (
                response_id,
                at("2026-03-02") + timedelta(minutes=20 * self.randrange(12)),
                self.mostly("1 ELM ST", ADDRESSES),
                self.choice([*[200] * 12, 302, 404, 500, None]),
                make_body(),
            )
            for response_id in self.sample(range(1000), 90)
        ]
        return [
            *rows,
            (1000, at("2026-03-01"), "1 ELM ST", 200, make_lookup_body("007")),
        ]
