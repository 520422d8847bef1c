"""Synthetic edge-case rows for each of the service's tables. Malformed values are intentional."""

from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

NAN = float("nan")
INFINITY = float("inf")
LONG_MAX = 2**63 - 1
at = datetime.fromisoformat

# This local time does not exist in the test time zone because it falls in the DST gap.
DST_GAP_TIMESTAMP = at("2024-03-31 02:30:00.000001")

EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    "  padded ",
    "NULL",
    'a "b", c',
    '"',
    '""',
    "back\\slash\\",
    '\\"',
    "two\nlines",
    "two\r\nlines",
    "lone\rreturn",
    "#hash",
    "tab\there",
    "{braces}",
    "\U0001f9ed",
    "～",
    "é",
    "x" * 30_000,
]

CHANGE_FEED = [
    (1, 1, "a", "no time yet", Decimal("1.00"), None, 1),
    (2, None, None, None, None, None, 1),
    (3, 1, "a", "", Decimal("-0.01"), at("2024-01-10 00:00:00"), 3),
    (3, 1, "a", "", Decimal("-0.01"), at("2024-01-10 00:00:00"), 3),
    (4, 1, "a ", "padded tenant", Decimal("2.50"), at("2024-01-20 10:00:00.000001"), 4),
    (5, 2, "A", "～", Decimal("999999999999.99"), at("2024-01-20 10:00:00.000001"), 4),
    (3, 1, "a", "", Decimal("-0.01"), at("2024-01-10 00:00:00"), 5),
    (6, 2, "A", "tie", None, at("2024-01-20 10:00:00.000001"), 5),
    (7, 3, "b", "just outside", None, at("2024-01-17 10:00:00.000001"), 5),
    (8, 4, "b", "just inside", None, at("2024-01-17 10:00:00.000002"), 5),
    (9, None, "b", 'a "b",\r\nc', Decimal("3.00"), at("2024-01-29 23:59:59.999999"), 6),
    (9, None, "b", 'a "b",\r\nc', Decimal("3.00"), at("2024-01-29 23:59:59.999999"), 6),
    (9, None, "b", 'a "b",\r\nc', Decimal("3.00"), at("2024-01-29 23:59:59.999999"), 8),
    (10, 5, None, "NULL", Decimal("0.00"), at("1969-12-31 23:59:59.999999"), 8),
    (11, 1, "a", "older but later", Decimal("-0.01"), at("2024-01-02 00:00:00"), 9),
    (12, 2, "A", "tie", None, at("2024-01-24 00:00:00"), 9),
    (13, 6, "c", "\U0001f9ed", Decimal("4.00"), at("2024-02-04 12:00:00"), 11),
    (14, 6, "c", "", Decimal("4.00"), DST_GAP_TIMESTAMP, 12),
    (15, 6, "c", None, Decimal("4.00"), DST_GAP_TIMESTAMP, 12),
    (16, 4, "b", "lost its time", None, None, 12),
    (17, None, "", "no id", None, at("2024-01-30 00:00:00"), 40),
]

NULL_TIMESTAMP_FEED = [
    (index, index // 2, "a", "v", None, None, delivery)
    for index, delivery in enumerate((2, 5, 5, 12))
]

TYPED_ROWS = [
    (-LONG_MAX - 1, LONG_MAX, NAN, "kept", True, DST_GAP_TIMESTAMP, date(2024, 3, 31)),
    (
        1,
        LONG_MAX,
        INFINITY,
        "",
        False,
        at("1969-12-31 23:59:59.999999"),
        date(1969, 12, 31),
    ),
    (2, None, None, None, None, None, None),
    (
        3,
        -5,
        0.1 + 0.2,
        " padded ",
        True,
        at("2024-01-01 00:00:00.000001"),
        date(2024, 1, 1),
    ),
    (LONG_MAX, 0, 5e-324, "é", None, at("2024-10-27 02:30:00"), None),
    *(
        (10 + index, index, -1.5e100, text, True, None, None)
        for index, text in enumerate(EDGE_CASE_STRINGS)
    ),
]

TYPED_COPY = [
    (-LONG_MAX - 1, LONG_MAX, NAN, "kept", True, DST_GAP_TIMESTAMP, at("2024-03-31")),
    (
        1,
        LONG_MAX - 1,
        INFINITY,
        None,
        False,
        at("1969-12-31 23:59:59.999"),
        at("1969-12-31 01:00"),
    ),
    (2, None, None, None, None, None, None),
    (3, -5, 0.3, "padded", True, at("2024-01-01 00:00:00.000001"), at("2024-01-01")),
    (3, -5, 0.3, "padded", True, at("2024-01-01 00:00:00.000001"), at("2024-01-01")),
    (LONG_MAX, 0, 5e-324, "é", True, at("2024-10-27 02:30:00"), None),
    (4, None, None, None, None, None, None),
    (4, 1, None, None, None, None, None),
    (None, None, None, None, None, None, None),
    (None, 7, 1.0, "no id", None, at("2030-01-01"), None),
]

_VALID_RECORD = "1,2,3.5,text,true,2024-01-01 10:00:00,2024-01-01"
CSV_FILES = {
    "plain": [
        "id,int_col,float_col,string_col,bool_col,timestamp_col,date_col",
        _VALID_RECORD,
        _VALID_RECORD,
        ",,,,,,",
        '"1","-9223372036854775808","-1E+5","a ""b"",\r\nc","FALSE","2024-03-31 02:30:00.5","2024-02-29"',
        '1,2,3,"",True,2024-01-01,2024-01-01',
        '1,2,3,"' + 'long "" ' * 5_000 + '",,,',
        "",
        '1,2,3,"open,true,,',
        '1,2,3,in"side,true,,',
        '1,2,3,"shut"after,true,,',
        "1,2,3,bare\nbreak,true,,",
        _VALID_RECORD + ",",
        '"",2,3,,,,',
        " 1,2,3,,,,",
        "+1,2,3,,,,",
        '"1\n",2,3,,,,',
        "1,9223372036854775808,3,,,,",
        "1,12.0,3,,,,",
        "1,2,.5,,,,",
        "1,2,NaN,,,,",
        "1,2,3,,yes,,",
        "1,2,3,,,2024-01-01 24:00:00,",
        "1,2,3,,,2024-01-01T10:00:00,",
        "1,2,3,,,2024-01-01 10:00:00.1234567,",
        "1,2,3,,,,2023-02-29",
        "id,int_col,float_col,string_col,bool_col,timestamp_col,date_col",
    ],
    "no header": [_VALID_RECORD.replace(",", "\t"), "2\t3\t4\t\tFalse\t2024-01-02\t"],
    "tie": ["a;b|c", "1;x|y", "99999999999999999999;2024-01-01"],
    "quoted commas": ['"a,b,c"|d', "1|2"],
    "broken first": ['"a,b', "1,2"],
    "header only": ["a|b||c"],
    "blank first": ["", "7", "", "1,2"],
}

SUBSCRIBERS = [
    ("s1", "F", 0, 2**40, "fibre", "rolling", -1.0, 0.1, "cash, at desk", "N"),
    ("s1", "M", 1, None, "", None, None, None, None, "Y"),
    ("s1 ", "M", 1, 3, "copper", "rolling", 1.0, 2.0, "debit", "Y"),
    ("s2", "F", 0, 1, "fibre", "rolling", 1.0, 2.0, "debit", "N"),
    ("s2", "F", 0, 1, "fibre", "rolling", 1.0, 2.0, "debit", "N"),
    (None,) * 10,
]


def _make_update(update_no, customer_id, add_ons, device, updated_at, delivery):
    return (
        update_no,
        customer_id,
        "N",
        "rolling",
        "fibre",
        None,
        7,
        0,
        1.5,
        None,
        add_ons,
        device,
        updated_at,
        delivery,
    )


SUBSCRIBER_UPDATES = [
    _make_update(1, "s1", None, None, at("2024-01-05"), 1),
    _make_update(2, "s1", [], {"model": None, "ports": None}, at("2024-01-05"), 2),
    _make_update(3, "S1", ["b", None, "a", "b"], {"model": "m", "ports": 2}, None, 6),
    _make_update(4, None, [None], None, at("2024-01-06"), 6),
    _make_update(4, None, [None], None, at("2024-01-06"), 6),
    _make_update(5, "s1", ["late"], None, at("2024-01-01"), 9),
    _make_update(6, "S1", None, None, None, 9),
    _make_update(7, "S1 ", None, None, DST_GAP_TIMESTAMP, 12),
]

USAGE_WIDE = [
    ("s1", *[1, NAN, LONG_MAX, ""] * 30),
    ("s1", *[None, INFINITY, -LONG_MAX, "a"] * 30),
    (None, *[None, 2.5, 3, None] * 29, None, None, None, None),
]


def _job(job_name, source, target, **options):
    """Build a job definition row. `source` and `target` are each a path or a (connection, table) tuple."""

    def build_endpoint_config(side, location, table_key):
        if isinstance(location, tuple):
            return {
                f"{side}_type": "postgres",
                f"{side}_conn": location[0],
                table_key: location[1],
            }
        return {f"{side}_type": "parquet", f"{side}_path": location}

    endpoints = build_endpoint_config(
        "source", source, "source_object"
    ) | build_endpoint_config("target", target, "target_table")
    return {"job_name": job_name} | endpoints | options


LOAD_JOBS = [
    _job("root", "/in", "/a", target_conn="db", target_table="s.one"),
    _job("second root", "", "/a", write_mode="Append", sample_rows=0),
    _job(
        "reads both",
        "/a",
        "/b",
        source_conn="db",
        source_object="s.one",
        unique_key="a,b.c",
    ),
    _job("onto itself", "/b", "/b", write_mode="upsert", unique_key=""),
    _job("alone", "/own", "/own", sample_rows=100_000, run_evolution=""),
    _job("after itself", "/b", "", schema_evolution="EVOLVE", source_object="a\n"),
    _job("ring 1", "/x", "/y", source_type=None),
    _job("ring 2", "/y", "/x", target_type="Parquet", target_table="a,b"),
    _job("behind ring", "/y", "/z", sample_rows=100_001),
    _job(
        "evolves",
        ("db", "s.one"),
        ("db", "s.two"),
        schema_evolution="fail",
        run_evolution="evolve",
    ),
    _job(
        "aborts",
        ("db", "s.one"),
        ("db", "s.two"),
        write_mode="overwrite",
        run_evolution="",
    ),
    _job("proceeds", ("db", "s.two"), ("db", "s.two")),
    _job("creates", ("db", "s.two"), ("db", "s.new"), write_mode=""),
    _job("no target", ("db", "s.two"), ("DB", "s.two")),
    _job("no source", ("", "s.one"), ("db", "s.gone")),
    _job("queries", ("db", "s.one"), ("db", ""), source_query=""),
    _job(
        "keyed",
        ("db", "s.one"),
        "/keyed",
        write_mode="upsert",
        unique_key="id,ID,gone,gone",
        incremental_key="a",
    ),
    _job(
        "keyed otherwise",
        ("db", "s.one"),
        "/keyed",
        write_mode="upsert",
        unique_key="id",
        incremental_key="at",
    ),
]

CATALOG_COLUMNS = [
    ("db", "s", "one", 1, "id", "BIGINT"),
    ("db", "s", "one", 3, "b", "TEXT"),
    ("db", "s", "one", 3, "a", "TEXT"),
    ("db", "s", "one", 2, "name", "TEXT"),
    ("db", "s", "two", 2, "id", "bigint"),
    ("db", "s", "two", 1, "Name", "TEXT"),
    ("db", "s", "\U0001f9ed", 1, "id", "INT"),
    ("db", "s", "～", 1, "id", "INT"),
    ("db", "s ", "one", 1, "id", "INT"),
    ("db", "Information_Schema", "tables", 1, "id", "INT"),
    ("system only", "pg_catalog", "pg_class", 1, "oid", "INT"),
]

_SAVED_WATERMARKS = [
    ("a", "timestamp", "2031-01-01 00:00:00.000000"),
    ("a", "timestamp", "2024-01-02 00:00:00.000000"),
    ("b", "timestamp", "2024-01-02 00:00:00.000000"),
    ("b", "timestamp", "2024-01-02 00:00:00"),
    ("c", "timestamp", "2024-03-31 02:30:00.000001"),
    ("A", "date", "2024-01-21"),
    ("no day", "timestamp", "2024-02-30 00:00:00.000000"),
    ("no leap", "date", "2023-02-29"),
    ("limit", "bigint", "-9223372036854775808"),
    ("beyond", "bigint", "9223372036854775808"),
    ("line end", "bigint", "1\n"),
    ("long", "decimal", "1" * 50 + ".5"),
    ("open", "decimal", "1."),
    ("empty", "string", ""),
    ("other", "double", "1"),
    ("set back", "bigint", "9007199254740993"),
    ("set back", "bigint", "damaged"),
    ("set back", "bigint", "9007199254740992"),
    ("set back", "bigint", "99"),
    ("set back", "string", "1"),
]

RUN_HISTORY = [
    (at("2024-01-01"), "root", 10, 1.0, "SUCCESS"),
    (at("2024-01-02"), "root", None, None, "FAILED"),
    (at("2024-01-02"), "root", None, None, "FAILED"),
    (at("2024-01-02"), "second root", 5, 0.0, "SUCCESS"),
    (at("2024-01-02"), "second root", 5, 1.0, "success"),
    (at("2024-01-03"), "ring 1", 1, 1.0, "FAILED"),
    (at("2024-01-01"), "alone", 1, 1.0, "FAILED"),
    (DST_GAP_TIMESTAMP, "alone", 1, NAN, "SUCCESS"),
    (DST_GAP_TIMESTAMP, "alone", 1, INFINITY, "SUCCESS"),
    (DST_GAP_TIMESTAMP, "alone", 1, None, "SUCCESS"),
    (DST_GAP_TIMESTAMP, "alone", None, 2.0, "SUCCESS"),
    (at("2024-01-04"), "not defined", 1, 1.0, "FAILED"),
    *((at("2023-12-01"), "one size", 7, 1.0 + run, "SUCCESS") for run in range(5)),
    *(
        (at("2023-12-01"), "fitted", 2**33 * run, 100.0 - run**2, "SUCCESS")
        for run in range(5)
    ),
    *(
        (at("2023-12-01"), "one slow run", run, 90.0 if run == 4 else 1.0, "SUCCESS")
        for run in range(10)
    ),
]


def _format_log_entry(message, level="INFO", time="2024-03-31 02:30:00"):
    return f"{time} | {level:8} | loader | {message}"


_LOG_LINES = [
    "  before the first entry",
    _format_log_entry("Run finished: 1 rows"),
    _format_log_entry("Run started: a | b "),
    _format_log_entry("Stage write took 1.5s "),
    _format_log_entry("Stage write took 2s"),
    _format_log_entry("Stage write took 2.50s"),
    _format_log_entry("Stage write took 3.00s"),
    _format_log_entry("Run finished: 1234567890123456789 rows"),
    _format_log_entry("Run finished: N/A rows"),
    _format_log_entry("Run finished: 5 rows"),
    _format_log_entry("Run started: ", time="not a time"),
    _format_log_entry("Run aborted:TIMEOUT", level="ERROR"),
    "Call stack with an ERROR and a timeout:",
    "",
    _format_log_entry("no real day", time="2024-02-30 00:00:00"),
    "2024-01-01 00:00:00 | INFO | cut short",
    _format_log_entry("Run started: c"),
    _format_log_entry("Stage count took 0.10s"),
    _format_log_entry("Run finished: 123,456,789,012,345,678 rows"),
    "",
    _format_log_entry("Run started: c"),
    "2024-01-01 00:00:00 |  |  | ",
    "2024-01-01 00:00:00 | | | x | y | z",
    _format_log_entry("Connect failed: unknown HOST for Role", level="info"),
    _format_log_entry("Connect failed:ghostly", level="WARNING"),
    _format_log_entry("Connect failed: who knows", time="2024-01-01 23:59:59"),
    _format_log_entry(" Connect failed: password"),
]

ROWS = {
    "change_feed": CHANGE_FEED,
    "typed_rows": TYPED_ROWS,
    "typed_copy": TYPED_COPY,
    "csv_records": [
        (file_name, 3_000 * index - 5, text)
        for file_name, records in CSV_FILES.items()
        for index, text in enumerate(records)
    ],
    "subscribers": SUBSCRIBERS,
    "subscriber_updates": SUBSCRIBER_UPDATES,
    "usage_wide": USAGE_WIDE,
    "load_jobs": LOAD_JOBS,
    "catalog_columns": CATALOG_COLUMNS,
    "watermark_saves": [
        (index, *watermark, datetime(2024, 1, 28 - index))
        for index, watermark in enumerate(_SAVED_WATERMARKS)
    ],
    "run_history": RUN_HISTORY,
    "log_lines": [
        *(("dense", index, text) for index, text in enumerate(_LOG_LINES)),
        *(
            ("sparse", 10_000 * index - 50_000, text)
            for index, text in enumerate(_LOG_LINES)
        ),
        *(
            ("busy", index, _format_log_entry("Stage write took 1.0s"))
            for index in range(130)
        ),
        ("no entries", 1, "INFO ERROR WARNING"),
    ],
    "region": [(0, "north")],
    "nation": [(0, "n", 0), (1, "nowhere", 9)],
    "customer": [
        {"c_custkey": key, "c_nationkey": nation}
        for key, nation in ((1, 0), (2, 1), (3, None))
    ],
    "orders": [
        {
            "o_orderkey": key,
            "o_custkey": customer,
            "o_totalprice": price,
            "o_orderdate": order_date,
        }
        for key, (customer, price, order_date) in enumerate(
            [
                (1, INFINITY, at("2024-12-31 23:30")),
                (1, NAN, None),
                (1, NAN, None),
                (2, None, None),
                (None, 1.0, None),
            ]
        )
    ],
    "lineitem": [
        {
            "l_orderkey": key,
            "l_quantity": quantity,
            "l_extendedprice": price,
            "l_discount": discount,
        }
        for key, quantity, price, discount in [
            (0, 1.0, 10.0, 0.1),
            (0, 1.0, 10.0, 0.1),
            (1, NAN, None, 0.0),
            (3, -INFINITY, -1e300, -0.0),
            (9, 2.0, 1e-300, 1.0),
        ]
    ],
}


def write(rows_by_table: dict[str, list], like: str, folder: Path) -> str:
    """Write each table's rows to Parquet in reverse order, using the table schemas in the `like` directory."""
    for table_name, rows in rows_by_table.items():
        schema = pq.read_schema(f"{like}/{table_name}.parquet").remove_metadata()
        records = [
            row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
            for row in rows
        ]
        pq.write_table(
            pa.Table.from_pylist(records[::-1], schema),
            folder / f"{table_name}.parquet",
        )
    return str(folder)
