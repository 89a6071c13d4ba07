"""Log data for the tests. All IP addresses, requests and corrupted bytes are synthetic."""

import random
from collections.abc import Iterable
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

UTC_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
TABLE_COLUMNS = {
    "access_lines": {
        "line_id": pa.int64(),
        "server_id": pa.int64(),
        "collected_on": pa.date32(),
        "line": pa.string(),
    },
    "log_messages": {
        "message_id": pa.int64(),
        "received_at": UTC_TIMESTAMP_TYPE,
        "server_id": pa.int64(),
        "payload": pa.binary(),
    },
    "csv_records": {
        "record_id": pa.int64(),
        "file_name": pa.string(),
        "csv_text": pa.string(),
    },
    "csv_file_lines": {
        "line_id": pa.int64(),
        "file_id": pa.int64(),
        "line": pa.string(),
    },
    "request_records": {
        "request_id": pa.int64(),
        "exported_at": UTC_TIMESTAMP_TYPE,
        **dict.fromkeys(("ip", "datetime", "request", "status"), pa.string()),
    },
    "web_servers": {
        "server_id": pa.int64(),
        "host_name": pa.string(),
        "contamination": pa.float64(),
    },
}

HISTORY_START = datetime(2024, 3, 4)
LIVE_START = datetime(2024, 4, 1)
DEFAULT_TIME = "01/Jan/2024:00:30:00 +0530"
BUSY_CLIENT_IP = "10.0.0.1"

EDGE_CASE_TIMES = [
    "1/jan/2024:0:3:0 +05:30",
    "10/Mar/2024:02:30:00 -0500",
    "03/NOV/2024:01:30:00 Z",
    "29/Feb/2024:23:59:59",
    "29/Feb/2024:23:59:59 ",
    "01/Jan/1900:00:00:00 +1800",
    "31/Dec/2200:23:59:59 -18:00",
    "01/Jan/1970:00:00:07 +0100",
    "01/Jan/2024:00:00:00 -0030",
    "29/Feb/1900:00:00:00 +0000",
    "31/Apr/2024:00:00:00 +0000",
    "00/Jan/2024:00:00:00 +0000",
    "31/Dec/1899:23:59:59 +0000",
    "01/Jan/2201:00:00:00 +0000",
    "01/Jan/2024:24:00:00 +0000",
    "01/Jan/2024:00:60:00 +0000",
    "01/Jan/2024:00:00:60 +0000",
    "01/Jan/2024:00:00:00 +1801",
    "01/Jan/2024:00:00:00 +0060",
    "01/Jan/2024:00:00:00 +05",
    "01/Jan/2024:00:00:00 z",
    "01/Jan/2024:00:00:00Z",
    "01/Jan/2024:00:00:00  ",
    "01/Jan/2024:00:00:00 +0000\n",
    " 01/Jan/2024:00:00:00 +0000",
    "01/Mär/2024:00:00:00 +0000",
    "01/\u017fep/2024:00:00:00 +0000",
    "01/anf/2024:00:00:00 +0000",
    "\u0661/Jan/2024:00:00:00 +0000",
    "",
]
EDGE_CASE_STATUSES = [
    "007",
    "0",
    "0" * 30 + "200",
    str(2**63 - 1),
    str(2**63),
    "9" * 40,
    "+200",
]
EDGE_CASE_STATUSES += ["-1", " 200", "200\n", "2e2", "200.0", "\u066200", ""]
EDGE_CASE_REQUESTS = [
    "",
    " ",
    "GET",
    "GET  /x",
    'GET /"q"',
    'a" 12 x',
    'x] "y',
    "a\rb",
    "a\nb",
]
EDGE_CASE_REQUESTS += [
    "GET /?a?b",
    "GET /é \U0001f600 x",
    "\x00",
    "GET /" + 'ab",' * 8_000,
]


def line(
    time: str | datetime = DEFAULT_TIME,
    status: int | str = 200,
    ip: str = BUSY_CLIENT_IP,
    request: str = "GET /a HTTP/1.1",
) -> str:
    """Build an access log line; a `datetime` is formatted as UTC."""
    if isinstance(time, datetime):
        time = f"{time:%d/%b/%Y:%H:%M:%S} +0000"
    return f'{ip} - - [{time}] "{request}" {status} -'


EDGE_CASE_LINES = [
    *(line(time) for time in EDGE_CASE_TIMES),
    *(line(status=status) for status in EDGE_CASE_STATUSES),
    *(line(request=request, status=599) for request in EDGE_CASE_REQUESTS),
    *(line(ip=ip) for ip in ("999.1.1.1000", "010.0.0.1", "1.2.3", "::1", "")),
    *(prefix + line() for prefix in (" ", "<134>", "\ufeff", "\n")),
    *(
        line() + suffix
        for suffix in ("x", "\r\n", "\n" + line(), line(), ' "-" ""', ' "a\nb" "c"')
    ),
    line("bad", "9" * 40),
    line()[:-1] + "512",
    line()[:-1] + "9" * 30 + ' "https://site.example/" "Agent/1.0"',
    line().replace("- -", "id sam", 1),
    line()[:40],
    '"',
    "",
    None,
]


def write_table(path: Path, table_name: str, rows: Iterable[tuple]) -> None:
    """Write rows to a single Parquet file using the named table's schema."""
    records = [dict(zip(TABLE_COLUMNS[table_name], row, strict=True)) for row in rows]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(records, pa.schema(TABLE_COLUMNS[table_name])), path
    )


def write_data_dir(data_dir: Path, **tables: Iterable[tuple]) -> str:
    """Write all tables to a data directory, leaving unspecified tables empty."""
    for table_name in TABLE_COLUMNS:
        write_table(
            data_dir / f"{table_name}.parquet", table_name, tables.get(table_name, ())
        )
    return str(data_dir)


def _random_line(rng: random.Random, time: datetime, error_weight: int = 6) -> str:
    ip = BUSY_CLIENT_IP if rng.random() < 0.4 else f"10.0.1.{rng.randrange(12)}"
    status = rng.choices([200, 301, 404, 500, 503], [80, 10, error_weight, 2, 1])[0]
    return line(
        time, status, ip, f"GET /page{rng.randrange(6)}?v={rng.randrange(3)} HTTP/1.1"
    )


def access_lines() -> list[tuple]:
    """Generate three weeks of skewed traffic with a night-time attack, many duplicates and edge cases."""
    rng = random.Random(1)
    offsets = [
        timedelta(rng.randrange(21), rng.gauss(13, 3) * 3600) for _ in range(3000)
    ]
    lines = [_random_line(rng, HISTORY_START + offset) for offset in offsets]
    attack_start = HISTORY_START + timedelta(days=6, hours=23)
    for second in (0, 0, 1, 300, 301, 601, 2401, 4202, 4203):
        lines += [
            line(attack_start + timedelta(seconds=second), status)
            for status in (599, 200)
        ]
    lines += [line(HISTORY_START + timedelta(days=9, hours=12))] * 400 + EDGE_CASE_LINES
    line_ids = rng.sample(range(-(10**12), 10**12), len(lines))
    server_ids = rng.choices([1, 2, 3, 77, None], [10, 4, 2, 1, 1], k=len(lines))
    return [
        (line_id, server_id, date(2024, 3, 25 + rng.randrange(4)), text)
        for line_id, server_id, text in zip(line_ids, server_ids, lines, strict=True)
    ] + [(2**63 - 1, 4, date(2024, 3, 25), line())]


def log_messages() -> list[tuple]:
    """Generate messages around three midnights in arrival order, with duplicates, late data and invalid UTF-8."""
    rng = random.Random(2)
    messages = []
    for _ in range(700):
        event_time = LIVE_START + timedelta(
            rng.randrange(3), rng.randrange(-3000, 3000, 10)
        )
        lag = rng.choices([0.25, 3600, 3600.001, -30, 90_000], [90, 2, 2, 3, 3])[0]
        server_id = rng.choice([1, 1, 2, 3, 99, None])
        payload = _random_line(rng, event_time, error_weight=120).encode()
        for redelivery_delay in [
            0,
            *rng.choices([0, 59.5, 60, 60.000001, 120], k=rng.choice([0, 0, 0, 3])),
        ]:
            lag += redelivery_delay
            messages.append((event_time + timedelta(seconds=lag), server_id, payload))
    edge_case_payloads = [
        None if text is None else text.encode() for text in EDGE_CASE_LINES
    ]
    edge_case_payloads += [
        line().encode() + suffix
        for suffix in (b"\xff", b"\xc3", b"\xc0\x80", b"\xed\xa0\x80")
    ]
    messages += [
        (LIVE_START + timedelta(seconds=i), 1, payload)
        for i, payload in enumerate(edge_case_payloads)
    ]
    messages += [(LIVE_START, 5, line(status=2**63 - k).encode()) for k in (1, 2)]
    messages += [(LIVE_START + timedelta(days=9), 1, line().encode())]
    messages.sort(key=lambda message: message[0])
    message_ids = rng.sample(range(10**6), len(messages))
    return [
        (message_id, *message)
        for message_id, message in zip(message_ids, messages, strict=True)
    ]


def quoted(text: str) -> str:
    """Quote a CSV field, escaping embedded quotes."""
    return '"' + text.replace('"', '""') + '"'


def csv_records() -> list[tuple]:
    """Generate records for every CSV layout, with edge-case headers and values and IDs interleaved across files."""
    rng = random.Random(3)
    malformed_records = [
        None,
        "",
        '"',
        'a"b,1,2,3',
        '"a"b,1,2,3',
        "a\r,1,2,3",
        "a,1,2",
        "a,1,2,3,4",
        ",,,",
    ]
    edge_case_ips = ["", ' a,"b" ', "a\r\nb\r", "\\"]
    files = {
        "lines.csv": [
            "\ufeffline",
            *(quoted(text) for text in EDGE_CASE_LINES if text is not None),
        ],
        "both.csv": [
            "ip,datetime,request,status,line",
            f"a,{DEFAULT_TIME},b,404,{quoted(line())}",
        ],
        "parsed.csv": [
            '"status",extra,ip,request,datetime,status',
            *(f"200,-1,a,b,{quoted(time)},x" for time in EDGE_CASE_TIMES),
            *(
                f'{quoted(status)},+5,"",,{DEFAULT_TIME},'
                for status in EDGE_CASE_STATUSES
            ),
            *(
                f"404,1.50,a,{quoted(request)},{DEFAULT_TIME},"
                for request in EDGE_CASE_REQUESTS
            ),
        ],
        'odd, "name".csv': [
            "ip,hour,day_of_week,status",
            "ip,hour,day_of_week,status",
            *malformed_records,
            *(
                "a,023,06,200",
                "a,24,0,200",
                "a,0,7,200",
                "a,-1,0,200",
                f"a,{2**32},0,200",
            ),
            *(f"{quoted(ip)},0,6,{900 + i}" for i, ip in enumerate(edge_case_ips)),
            *(f"a,{int(rng.gauss(13, 2))},{rng.randrange(5)},200" for _ in range(900)),
        ],
        "numbers.csv": [
            ",n,wide,empty,text",
            f",{-(2**63)},{2**63},,1.",
            ',007,1,"",.5',
        ],
        "header-only.csv": ["line"],
        "bad-header.csv": ['line,"', quoted(line())],
        "null-header.csv": [None, "a"],
    }
    return [
        (record_index * 100 + file_index, file_name, text)
        for file_index, (file_name, records) in enumerate(files.items())
        for record_index, text in enumerate(records)
    ]


def request_records() -> list[tuple]:
    """Generate many versions of a few request IDs to exercise every tie-breaker."""
    rng = random.Random(4)
    times = [DEFAULT_TIME, "31/Dec/2023:19:00:00 Z", "01/Jan/2024:00:30:00 +0000"]

    def make_version(request_id: int, time: str | None, status: str | None) -> tuple:
        exported_at = LIVE_START + timedelta(hours=6 * rng.randrange(2))
        ip, request = rng.choices([None, "", "a", "\uffff", "\U0001f600"], k=2)
        return request_id, exported_at, ip, time, request, status

    statuses = ["99", "200"]
    rows = [
        make_version(rng.randrange(40), rng.choice(times), rng.choice(statuses))
        for _ in range(900)
    ]
    rows += [
        make_version(-(10**9) * i, time, "200")
        for i, time in enumerate([*EDGE_CASE_TIMES, None])
    ]
    return rows + [
        make_version(i, DEFAULT_TIME, status)
        for i, status in enumerate([*EDGE_CASE_STATUSES, None], 35)
    ]


WEB_SERVERS = [
    (1, "one", 0.07),
    (2, "two", 0.5),
    (3, "three", float("nan")),
    (4, "four", None),
]
WEB_SERVERS += [(5, "idle", 0.0), (6, "other", 2.0)]
