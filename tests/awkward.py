"""Generate a small edge-case dataset with many nulls, ties, duplicates, boundary timestamps and malformed text.

All data is synthetic, including the deliberately corrupted lines and messages.
"""

import json
import random
from pathlib import Path

from tests.builders import (
    Record,
    local_to_epoch,
    make_message,
    epoch_to_utc,
    write_tables,
)

TEXTS = [None, "", " ", "a", "A", "a ", 'say "hi", ok', "back\\slash", "two\nlines"]
TEXTS += ["caf\u00e9", "cafe\u0301", "🎁", "～"]
SOURCES = [None, "", "None", "other source", "mail", "mail/x", "/start", "～", "🎁"]
PAGES = [
    *[
        None,
        "",
        "/",
        "/start",
        "/start",
        "/start ",
        "start",
        "//shop//",
        "/shop/a/b/c/d",
        "/shop/a?x=/y",
        "/shop#/z",
    ],
    *[
        "/cart",
        "/checkout/address",
        "/checkout/payment",
        "/checkout/done",
        '/q="a",b',
        "/🎁",
        "/～",
        "other target",
    ],
]
VISITORS = [
    None,
    "",
    "7",
    "07",
    "busy",
    "busy",
    "busy",
    "busy",
    "18446744073709551615",
    "8",
    "9",
    "10",
]

# Cover both sides of midnight, a week boundary, the model cutoff, and DST changes in the local and session time zones.
BASE_TIMES = [
    "2016-08-01 00:00",
    "2016-08-07 00:00",
    "2016-08-07 12:00",
    "2016-08-08 00:00",
    "2016-10-02 02:30",
]
BASE_TIMES += [
    "2016-10-01 19:30",
    "2016-10-17 00:00",
    "2016-11-06 01:30",
    "2016-11-07 00:00",
    "2016-09-01 00:00",
]
OFFSETS = [
    0,
    0,
    -1,
    1,
    59,
    60,
    299,
    300,
    599,
    600,
    -600,
    660,
    -1800,
    1800,
    1801,
    3600,
    3601,
    5401,
]
DURATIONS_MS = [
    None,
    0,
    0,
    0,
    -1500,
    1,
    999,
    1000,
    59_999,
    61_000,
    1_800_000,
    3_600_000,
]

MALFORMED_LINES = [
    *[
        "",
        " \t",
        "null",
        "[]",
        "17",
        "export stopped",
        '{"visitStartTime":1470553200',
        "{}",
    ],
    *[
        '{"visitStartTime":"1470553200"}',
        '{"visitStartTime":1470553200.0}',
        '{"visitStartTime":1470553200000}',
    ],
    *[
        '{"visitStartTime":-5}',
        '{"visitStartTime":0}',
        '{"visitStartTime":9223372036854775808}',
    ],
    *[
        '[{"visitStartTime":1470553200}]',
        '{"visitStartTime":1470553200} x',
        "{'visitStartTime':1470553200}",
    ],
    '{"visitStartTime":1470553200}{"visitStartTime":1470553201}',
    '{"extra":{"visitStartTime":1470553200}}',
    '{"device":"unknown","visitStartTime":1470553200}',
    '{"hits":"none","visitStartTime":1470553200,"fullVisitorId":7}',
    '{"hits":["x",{"page":{"pagePath":5}},{"time":"1","page":{"pagePath":"/cart"}}],"visitStartTime":1470553200}',
    '{"trafficSource":{"source":5,"referralPath":"/x"},"visitStartTime":1470553200}',
    '{"fullVisitorId":true,"visitStartTime":1470553200}',
    ' \t{"visitStartTime" : 1470553200, "fullVisitorId": 18446744073709551615} \r',
]
MALFORMED_BYTES = [
    None,
    b"",
    b'{"visitStartTime":1470553200,"fullVisitorId":"\xff\xc0"}',
]

FILES = [
    "20160731.json",
    "20160801.json",
    "20160803.json",
    "20160803.json.bak",
    "20160804 (a+b=100%).json",
]
FILES += [
    "20160804.tmp",
    "20160807.json",
    "20160807.json",
    "20160807.json",
    "20160807.json.bak",
    "draft.json",
]

REPORT_LINES = [
    *[
        "date,pagePath,count",
        "",
        "20160631,/a,1",
        "2016-06-30,/a,1",
        "2016063,/a,1",
        "20160630,/a",
        "20160630,/a,1,",
    ],
    *[
        "20160630,/a,-1",
        "20160630,/a, 1",
        "20160630,/a,n/a",
        f"20160630,/a,{'9' * 19}",
        f"20160630,/a,{'9' * 18}",
    ],
    *[
        '"20160630","/a","007"',
        '20160630,"",7',
        '20160630,"/open,7',
        "20160229,/leap,1",
        "00000101,/a,1",
    ],
]

TIMESTAMPS = [
    "2016-06-15T04:13:00",
    "2016-06-15T23:59:00",
    "2016-10-02T02:30:00",
    "2016-06-16T00:00:30",
]
MALFORMED_TIMESTAMPS = [
    "2016-02-30T00:00:00",
    "2016-06-15T24:00:00",
    "2016-06-15 04:14:00",
    "2016-06-15T04:15",
]


def _random_visit(rng: random.Random) -> Record:
    def maybe_null(value):
        return value if rng.random() > 0.06 else None

    pages = rng.choices(PAGES, k=rng.choice([0, 1, 1, 1, 2, 3, 5, 9]))
    if rng.random() < 0.1:
        pages += [
            "/cart",
            "/checkout/address",
            rng.choice(PAGES),
            "/checkout/payment",
            "/checkout/done",
        ]
    hits = [
        maybe_null(
            {"time": rng.choice(DURATIONS_MS), "page": maybe_null({"pagePath": page})}
        )
        for page in pages
    ]
    device = {
        "browser": rng.choice(TEXTS),
        "deviceCategory": rng.choice(TEXTS[:4]),
        "operatingSystem": rng.choice(TEXTS),
    }
    return {
        "fullVisitorId": (
            rng.choice(VISITORS) if rng.random() < 0.8 else str(rng.randrange(100, 160))
        ),
        "visitStartTime": maybe_null(
            local_to_epoch(rng.choice(BASE_TIMES)) + rng.choice(OFFSETS)
        ),
        "device": maybe_null({**device, "isMobile": rng.choice([None, True, False])}),
        "geoNetwork": maybe_null({"country": rng.choice(TEXTS)}),
        "trafficSource": maybe_null(
            {
                "source": rng.choice(SOURCES),
                "referralPath": rng.choice([None, "/", "/x", ""]),
            }
        ),
        "hits": maybe_null(hits),
    }


def _random_count_update(rng: random.Random) -> Record | bytes | None:
    timestamp = rng.choice(TIMESTAMPS * 3 + MALFORMED_TIMESTAMPS)
    begin = timestamp + rng.choice(["", "Z", ".000Z", ".5-07:00", "+05:30", " UTC"])
    update = {
        "begin": begin,
        "num": rng.choice([rng.randrange(-5, 50)] * 6 + ["3", 1.5, None, 2**63]),
    }
    return rng.choice(
        [update] * 12 + [{"num": 3}, {"begin": 5, "num": 3}, *MALFORMED_BYTES]
    )


def write_edge_case_tables(data_dir: Path, seed: int = 1) -> str:
    rng = random.Random(seed)
    visits = [_random_visit(rng) for _ in range(500)]
    visits += rng.choices(visits, k=40)
    visits.append(
        {
            **visits[0],
            "visitStartTime": local_to_epoch(BASE_TIMES[2]),
            "hits": [{"time": 90_000_000, "page": None}],
        }
    )

    exported_visits = [_random_visit(rng) for _ in range(450)] + rng.choices(
        visits, k=20
    )
    raw_lines = [
        json.dumps(record, ensure_ascii=rng.random() < 0.5)
        for record in exported_visits
    ] + MALFORMED_LINES * 3
    raw_lines += rng.choices(raw_lines, k=60)
    line_numbers = rng.sample(range(-50, 10**6), len(raw_lines))
    session_lines = [
        {
            "file_name": f"ga_sessions_{rng.choice(FILES)}",
            "line_no": line_no,
            "line": line,
        }
        for line_no, line in zip(line_numbers, raw_lines)
    ]

    def make_topic_messages(values: list) -> list[Record]:
        return [
            make_message(index // 3, value, rng.randrange(150), index % 3)
            for index, value in enumerate(values)
        ]

    paths = ["", "/a", "/a ", "/b", '"/q=""a"",b"', "/c\\", "/🎁", "/～"]
    report_lines = [
        f"2016063{rng.randrange(2)},{rng.choice(paths)},{rng.randrange(4)}"
        for _ in range(200)
    ]
    report_lines += REPORT_LINES * 4
    minutes = [
        epoch_to_utc(local_to_epoch(BASE_TIMES[1]) + 60 * minute_offset)
        for minute_offset in range(-40, 70)
    ]
    report_dirs = [
        "out/popular_page1",
        "out/popular_page2",
        "prev/popular_page1",
        "out/other",
        "old/popular_page1",
    ]
    return write_tables(
        data_dir,
        web_visits=visits,
        session_lines=session_lines,
        visit_messages=make_topic_messages(
            rng.choices(raw_lines, k=500) + MALFORMED_LINES + MALFORMED_BYTES
        ),
        count_messages=make_topic_messages(
            [_random_count_update(rng) for _ in range(200)]
        ),
        served_minutes=[
            {"begin": begin, "num": rng.choice([None, 1, 2, 3])} for begin in minutes
        ],
        page_report_lines=[
            {
                "folder": rng.choice(report_dirs),
                "file_name": f"{line_no % 2}.csv",
                "line_no": line_no,
                "line": line,
            }
            for line_no, line in enumerate(report_lines)
        ],
    )
