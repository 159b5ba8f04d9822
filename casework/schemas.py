"""Column names and schemas of the tables that the jobs read and write."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from typing import Self

REQUEST_ID = "service_request_id"
REQUEST_TIME = "requested_datetime"
VIOLATION_ID = "cartodb_id"
VIOLATION_TIME = "casecreateddate"
ADDRESS = "address"
ACCOUNT = "opa_account_num"
ARRIVAL = "arrival_seq"
PREVIOUS_ACCOUNT = "previous_account"


@dataclass(frozen=True)
class TableSpec:
    """A table's name, primary key and Spark SQL column types.

    ``optional`` columns may be missing from files and are then read as null. ``bookkeeping`` lists
    metadata columns that only some jobs read and write, and that all others must preserve. Stored
    files are sorted by ``sought_by``, the lookup key used by streaming jobs.
    """

    name: str
    key: tuple[str, ...]
    types: Mapping[str, str]
    optional: tuple[str, ...] = ()
    bookkeeping: Mapping[str, str] = field(default_factory=dict)
    sought_by: str | None = None

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def ddl(self) -> str:
        return ", ".join(f"{column} {dtype}" for column, dtype in self.types.items())

    def plus(self, **types: str) -> Self:
        """Return a copy with extra columns, marked optional because older files lack them."""
        return replace(
            self, types={**self.types, **types}, optional=(*self.optional, *types)
        )

    def with_bookkeeping(self, *names: str) -> Self:
        """Return a copy whose schema includes the named ``bookkeeping`` columns (default: all)."""
        return self.plus(
            **{name: self.bookkeeping[name] for name in names or self.bookkeeping}
        )


# Raw inputs.

REQUEST_FEED = TableSpec(
    "request_feed",
    (ARRIVAL,),
    {
        ARRIVAL: "bigint",
        "fetched_at": "timestamp",
        REQUEST_ID: "string",
        "status": "string",
        ADDRESS: "string",
        REQUEST_TIME: "string",
        "agency_responsible": "string",
        "service_name": "string",
        "zipcode": "string",
        "status_notes": "string",
    },
)

VIOLATION_FEED = TableSpec(
    "violation_feed",
    (ARRIVAL,),
    {
        ARRIVAL: "bigint",
        "fetched_at": "timestamp",
        VIOLATION_ID: "bigint",
        ACCOUNT: "string",
        VIOLATION_TIME: "string",
        "violationcode": "string",
    },
)

REQUEST_PAGES = TableSpec(
    "request_pages",
    ("page_id",),
    {
        "page_id": "bigint",
        "download_id": "bigint",
        "fetched_at": "timestamp",
        "page_offset": "bigint",
        "page_limit": "int",
        "http_status": "int",
        "body": "string",
    },
)

VIOLATION_PAGES = replace(REQUEST_PAGES, name="violation_pages")

LOOKUP_RESPONSES = TableSpec(
    "lookup_responses",
    ("response_id",),
    {
        "response_id": "bigint",
        "fetched_at": "timestamp",
        ADDRESS: "string",
        "http_status": "int",
        "body": "string",
    },
)

STATUS_CHANGES = TableSpec(
    "status_changes",
    ("change_id",),
    {
        "change_id": "bigint",
        REQUEST_ID: "string",
        "status": "string",
        "changed_at": "timestamp",
    },
)

# State persisted between runs.

SERVICE_REQUESTS = TableSpec(
    "service_requests",
    (REQUEST_ID,),
    {
        REQUEST_ID: "string",
        "status": "string",
        ADDRESS: "string",
        REQUEST_TIME: "timestamp",
    },
    bookkeeping={ARRIVAL: "bigint"},
    sought_by=ADDRESS,
)

CODE_VIOLATIONS = TableSpec(
    "code_violations",
    (VIOLATION_ID,),
    {VIOLATION_ID: "bigint", ACCOUNT: "string", VIOLATION_TIME: "timestamp"},
    bookkeeping={
        ARRIVAL: "bigint",
        PREVIOUS_ACCOUNT: "string",
        "page_id": "bigint",
        "record_no": "int",
    },
    sought_by=ACCOUNT,
)

ADDRESS_CACHE = TableSpec(
    "address_cache",
    (ADDRESS,),
    {
        ADDRESS: "string",
        ACCOUNT: "string",
        "created_at": "timestamp",
        "updated_at": "timestamp",
    },
    sought_by=ADDRESS,
)

VIOLATION_COUNTS = TableSpec(
    "violation_counts",
    (REQUEST_ID,),
    {
        REQUEST_ID: "string",
        ACCOUNT: "string",
        "violation_count": "bigint",
        "created_at": "timestamp",
        "updated_at": "timestamp",
    },
    sought_by=REQUEST_ID,
)
