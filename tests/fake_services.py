"""Fakes for the two remote services. They run inside Spark workers and open no sockets."""

import json
import sqlite3
import time
import uuid
from contextlib import closing
from dataclasses import dataclass, field
from pathlib import Path
from urllib.parse import parse_qs, unquote, urlsplit

from tests.made_up import make_lookup_body

LOOKUP_URL = "https://lookup.example/search/"
SOURCE_URL = "https://source.example/sql"

_COLUMNS = {
    "service_requests": (
        "service_request_id, status, address, requested_datetime, agency_responsible"
    ),
    "code_violations": "cartodb_id, opa_account_num, casecreateddate",
}


@dataclass
class _RecordingService:
    """Records each call in a file, since calls come from multiple processes."""

    log_dir: Path

    def __call__(self, url: str, timeout: float) -> tuple[int, str]:
        start_time = time.time()
        try:
            return self.respond(url)
        finally:
            record = {
                "url": unquote(url),
                "timeout": timeout,
                "began": start_time,
                "ended": time.time(),
            }
            (self.log_dir / f"{uuid.uuid4().hex}.call").write_text(json.dumps(record))

    def calls(self) -> list[dict]:
        records = (json.loads(path.read_text()) for path in self.log_dir.glob("*.call"))
        return sorted(records, key=lambda record: record["began"])

    def respond(self, url: str) -> tuple[int, str]:
        raise NotImplementedError


@dataclass
class FakeSource(_RecordingService):
    """Runs queries on ``tables``. ``faults`` maps an offset to an HTTP status, or None to time out.

    Responses are capped at ``max_rows`` rows, and the page at offset ``hole`` is empty.
    """

    tables: dict[str, list[tuple]]
    faults: dict[int, int | None] = field(default_factory=dict)
    max_rows: int | None = None
    hole: int | None = None

    def respond(self, url: str) -> tuple[int, str]:
        (query,) = parse_qs(urlsplit(url).query)["q"]
        offset = int(query.rpartition(" ")[2])
        status = self.faults.get(offset, 200)
        if status is None:
            raise TimeoutError
        with closing(sqlite3.connect(":memory:")) as connection:
            connection.row_factory = sqlite3.Row
            for name, columns in _COLUMNS.items():
                connection.execute(f"CREATE TABLE {name} ({columns})")
                placeholders = ", ".join("?" for _ in columns.split())
                rows = self.tables.get(name, [])
                connection.executemany(
                    f"INSERT INTO {name} VALUES ({placeholders})", rows
                )
            results = (
                []
                if offset == self.hole
                else list(map(dict, connection.execute(query)))
            )
            return status, json.dumps({"rows": results[: self.max_rows]})


@dataclass
class FakeLookups(_RecordingService):
    """Resolves addresses in ``accounts``, times out on ``SLOW``, and returns 404 otherwise."""

    accounts: dict[str, str | None]

    def respond(self, url: str) -> tuple[int, str]:
        address = unquote(url.removeprefix(LOOKUP_URL))
        time.sleep(0.02)
        if address == "SLOW":
            raise TimeoutError
        return (
            (200, make_lookup_body(self.accounts[address]))
            if address in self.accounts
            else (404, "")
        )

    def asked(self) -> list[str]:
        return sorted(call["url"].removeprefix(LOOKUP_URL) for call in self.calls())
