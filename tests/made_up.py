"""Test table builders. All traffic is synthetic, and data quality issues are injected deliberately."""

import datetime
import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from footfall.sources.log_lines import FIELDS
from footfall.sources.tables import SCHEMAS

HIT_SCHEMA = "client_ip string, epoch_us bigint, epoch_ts bigint, url string"
SHOP_BASE_URL = "https://shop.example.com:443"

# 2024-03-11 00:00:00 UTC.
START_EPOCH_SECONDS = 1_710_115_200

# Gaps between hits, at and around the boundaries for minutes, time slices, session gaps and limits.
HIT_GAPS_SECONDS = [
    0,
    0,
    0,
    1,
    1,
    2,
    5,
    20,
    59,
    60,
    61,
    299,
    300,
    301,
    600,
    899,
    899,
    900,
    901,
    1800,
    30_000,
]

_PATHS = [
    *["/", "/cart", "/checkout/address", "/checkout/pay", "/checkout/done"] * 3,
    *[
        "/p/lamp-1",
        "/p/lamp-2",
        "/p/rug-3",
        "/p/rug-3/reviews",
        "/p/",
        "/c/lamps",
        "/CART",
    ],
    *["/a.js", "/a.JPG", "/a.json", "/i/b.png", "/\xe9", "/é", "/\U0001f6d2", "/￮"],
    *[
        "/cart?campaign=spring",
        "/?x=1&campaign=&campaign=b",
        "/?xcampaign=c?campaign=d",
        "/cart#a",
    ],
    *["/checkout/done?a=b&campaign=Self%20Made", "/5%_x"],
]
_EDGE_CASE_REQUEST_LINES = [
    "-",
    "",
    "- - - ",
    "GET  /two-spaces",
    " /lead",
    "GET ?only",
    "POST /cart HTTP/1.0",
]
_USER_AGENTS = [
    "Fox/1.0 (Desk)",
    "FOX/2.5 (Desk)",
    "Owl/3 (Pocket) Fox/.",
    "AntBot/9",
    "",
    "-",
    "Ü+(",
]
_CLIENT_IPS = [
    "10.0.0.1",
    "10.0.0.2",
    "10.0.1.9",
    "010.0.0.1",
    "9.9.9.9",
    "10.0.0.256",
    "2001:db8::1",
]
_INVALID_TIMESTAMPS = [
    *[
        "junk",
        "2024",
        "2024-02-30T10:00:00Z",
        "2024-03-11T24:00:00Z",
        "2024-03-11T10:00:60Z",
    ],
    *[
        "2024-03-11T10:00:00.Z",
        "2024-03-11T10:00:00.1234567890Z",
        "2024-03-11T10:00:00+01:00",
    ],
]
_EXTREME_TIMESTAMPS = [
    "0001-02-01T00:00:00Z",
    "1582-10-10T12:00:00Z",
    "9999-12-30T23:59:59.999999Z",
]


def make_arrow_table(schema, rows):
    """Build an Arrow table from row tuples and a Spark DDL schema string."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, arrow_schema)


def write_tables(data_dir, **tables):
    """Write each input table to ``data_dir`` as Parquet. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def moment(epoch_seconds):
    """Convert epoch seconds, which may be fractional, to a UTC datetime."""
    epoch = datetime.datetime(1970, 1, 1, tzinfo=datetime.timezone.utc)
    return epoch + datetime.timedelta(seconds=epoch_seconds)


def request(
    epoch_seconds=START_EPOCH_SECONDS,
    client_ip="10.0.0.1",
    path="/",
    fraction=".000000",
    **fields,
):
    """Build the 17-field tuple for a valid request. Any field can be overridden by keyword."""
    values = [
        *[
            f"{moment(epoch_seconds):%Y-%m-%dT%H:%M:%S}{fraction}Z",
            "lb-1",
            client_ip,
            "5000",
        ],
        *["172.16.0.1", "80", "0.1", "0.2", "0.3", "200", "200", "0", "512"],
        *[
            f"GET {SHOP_BASE_URL}{path} HTTP/1.1",
            _USER_AGENTS[0],
            "TLS_AES_128_GCM_SHA256",
            "TLSv1.3",
        ],
    ]
    return tuple({**dict(zip(FIELDS, values, strict=True)), **fields}.values())


def line(fields):
    """Format a request tuple as an ELB log line."""
    return '{} {} {}:{} {}:{} {} {} {} {} {} {} {} "{}" "{}" {} {}'.format(*fields)


def make_random_hits(
    seed,
    num_clients=12,
    max_hits_per_client=60,
    urls=("/a", "/a", "/b", "/c", "/x.js", "", None),
):
    """Generate shuffled ``HIT_SCHEMA`` rows with ties, duplicates and times before and after the epoch."""
    rng = random.Random(seed)
    hits = []
    for client_id in range(num_clients):
        epoch_ts = rng.randrange(-5000, 5000)
        for _ in range(rng.randrange(1, max_hits_per_client)):
            epoch_ts += rng.choice(HIT_GAPS_SECONDS)
            epoch_us = epoch_ts * 1_000_000 + rng.choice([0, 0, 1, 999_999])
            hits += [
                (f"c{client_id}", epoch_us, epoch_ts, rng.choice(urls))
            ] * rng.choice([1, 1, 1, 5])
    rng.shuffle(hits)
    return hits


def make_edge_case_tables(seed=7):
    """Generate small input tables with many ties, boundary cases, duplicates and invalid values."""
    rng = random.Random(seed)
    labels = [
        (_CLIENT_IPS[0], True, 0),
        (_CLIENT_IPS[0], False, 0),
        (_CLIENT_IPS[0], None, 1),
    ]
    labels += [
        (_CLIENT_IPS[1], True, 2),
        (_CLIENT_IPS[2], True, 11),
        ("no traffic", False, 1),
    ]
    base_ip = 10 * 2**24
    return {
        "access_log": _make_edge_case_requests(rng, START_EPOCH_SECONDS),
        "elb_log": _make_edge_case_log_lines(
            rng, _make_edge_case_requests(rng, START_EPOCH_SECONDS + 86_400)
        ),
        "cookie_hits": _make_edge_case_beacons(rng),
        "client_labels": [
            (label_id, client_ip, is_robot, moment(START_EPOCH_SECONDS + day * 86_400))
            for label_id, (client_ip, is_robot, day) in enumerate(labels)
        ],
        "ip_networks": [
            (4, base_ip, base_ip + 2**23, "wide", "home"),
            (3, base_ip + 1, base_ip + 2, "twin", "office"),
            (2, base_ip + 1, base_ip + 2, None, "mobile"),
            (1, base_ip + 300, base_ip + 200, "backwards", "campus"),
        ],
        "ua_rules": [
            (1, "browser", 5, "fox", "Fox"),
            (2, "browser", 5, "OWL/", "Owl"),
            (3, "platform", 1, "(desk", "Desk"),
            (4, "platform", 1, "ü+(", "Odd"),
            (5, "robot", 1, "bot", "Bot"),
            (6, "robot", 0, "f.x", "Never"),
            (7, "colour", 0, "", "Ignored"),
        ],
        "url_routes": [
            ("/c", "c"),
            ("/cart", "cart"),
            ("/checkout/", "pay"),
            ("/5%_", "other"),
        ],
        "events": [(None, moment(0)), (1, None)]
        + [
            (int(client_ip[1:]), moment(epoch_us / 1e6))
            for client_ip, epoch_us, _, _ in make_random_hits(1)
        ],
    }


def _make_edge_case_requests(rng, start_ts):
    requests = [
        request(time=timestamp)
        for timestamp in _INVALID_TIMESTAMPS + _EXTREME_TIMESTAMPS
    ]
    requests += [
        request(epoch_ts, "1.1.1.1", fraction=".5") for epoch_ts in (-901, -1, 0, 10)
    ]
    for client_ip in _CLIENT_IPS:
        epoch_ts = start_ts + rng.randrange(80_000)
        for _ in range(70):
            epoch_ts += rng.choice(HIT_GAPS_SECONDS)
            fields = {
                "fraction": rng.choice(["", ".5", ".500000", ".500000999", ".999999"]),
                "elb": rng.choice(["lb-1", "lb-2"]),
                "client_port": rng.choice(["1", "1", "01", "-"]),
                "backend_time": rng.choice(
                    ["0", "0.25", "1", "12.5", "-1", "NaN", "1e3", "1."]
                ),
                "elb_status_code": rng.choice(
                    ["200", "200", "404", "500", "0503", "600", "-"]
                ),
                "sent_bytes": rng.choice(["1", "9" * 18, "9" * 19, "٣"]),
                "ua": rng.choice(_USER_AGENTS),
            }
            if rng.random() < 0.1:
                fields["request"] = rng.choice(_EDGE_CASE_REQUEST_LINES)
            num_copies = rng.choice([1, 1, 1, 2])
            requests += [
                request(epoch_ts, client_ip, rng.choice(_PATHS), **fields)
            ] * num_copies
    # Add a bot that runs across midnight, a burst of identical requests, and three similar scrapers.
    requests += [
        request(start_ts + 84_000 + n * 7, "6.6.6.6", f"/p/{n % 9}") for n in range(700)
    ] * 3
    requests += [request(start_ts, "7.7.7.7")] * 1200
    for scraper_ip, first_page in [
        ("8.0.0.1", 0),
        ("8.0.0.2", 0),
        ("8.0.0.3", 5),
        ("8.0.0.4", 11),
    ]:
        requests += [
            request(start_ts + n, scraper_ip, f"/p/{n}")
            for n in range(first_page, first_page + 20)
        ]
    rng.shuffle(requests)
    return requests


def _make_edge_case_log_lines(rng, requests):
    """Batch requests into hourly files, some late or early, and add malformed lines and duplicate files."""
    lines_by_file = {}
    for fields in requests:
        delivery_hour = START_EPOCH_SECONDS // 3600 + 30
        if fields[0].startswith("2024") and fields[0] not in _INVALID_TIMESTAMPS:
            event_time = datetime.datetime.fromisoformat(f"{fields[0][:19]}+00:00")
            delivery_hour = int(event_time.timestamp()) // 3600 + rng.choice(
                [1, 1, 1, 1, 1, 1, 2, 2, 0, 12]
            )
        lines_by_file.setdefault(
            (f"hour-{delivery_hour}.log", delivery_hour), []
        ).append(line(fields))
    valid_line = line(request())
    edge_case_lines = [
        "",
        "  ",
        "\t",
        valid_line + " ",
        valid_line + " x",
        valid_line[:90],
        valid_line + valid_line,
        valid_line,
        " " + valid_line,
    ]
    edge_case_lines += [
        valid_line.replace("172.16.0.1:80", "-"),
        valid_line.replace("lb-1", "lb\t1"),
    ]
    edge_case_lines += map(
        line, [request(ua='a "b" c'), request(ua="a\tb"), request(client_port="")]
    )
    delivery_hour = START_EPOCH_SECONDS // 3600 + 40
    for file_name in ["_b/é [1]*%20+~.log", ".a=:.log.gz", "c.log"]:
        lines_by_file[file_name, delivery_hour] = edge_case_lines
    lines_by_file["same lines in another order", delivery_hour] = edge_case_lines[::-1]
    return [
        (file_name, line_no, moment(delivery_hour * 3600), value)
        for (file_name, delivery_hour), lines in lines_by_file.items()
        for line_no, value in enumerate(lines, start=1)
    ]


def _make_edge_case_beacons(rng):
    def maybe_null(value):
        return None if rng.random() < 0.05 else value

    beacons = []
    for cookie_id in range(-2, 14):
        received_ts = START_EPOCH_SECONDS + 6 * 86_400 + rng.randrange(4000)
        client_ip = rng.choice(_CLIENT_IPS[:3])
        for _ in range(40):
            received_ts += rng.choice(
                [*HIT_GAPS_SECONDS, 7 * 86_400] if cookie_id < 2 else HIT_GAPS_SECONDS
            )
            client_ip = rng.choice([client_ip] * 8 + _CLIENT_IPS[:3])
            client_ts = received_ts + rng.choice(
                [0] * 12 + [0.5, 0.999999, -7199, -7200, 1, 10**8]
            )
            account_id = (
                cookie_id + rng.randrange(2)
                if 0 < cookie_id < 9 and rng.random() < 0.3
                else None
            )
            fields = [
                cookie_id,
                account_id,
                client_ip,
                rng.randrange(2),
                rng.choice(_USER_AGENTS[:3]),
            ]
            fields = [
                *map(maybe_null, fields),
                maybe_null(SHOP_BASE_URL + rng.choice(_PATHS)),
            ]
            beacons.append(
                (
                    rng.getrandbits(40),
                    maybe_null(moment(client_ts)),
                    moment(received_ts),
                    *fields,
                )
            )
    resend_delay = datetime.timedelta(days=2)
    resent_beacons = [
        (hit_id, ts, received_at + resend_delay, 99, 99, *rest)
        for hit_id, ts, received_at, _, _, *rest in beacons[::17]
    ]
    return beacons + beacons[::13] + resent_beacons
