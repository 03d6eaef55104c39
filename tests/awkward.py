"""Handwritten input tables covering edge cases. All text is synthetic, including the malformed values."""

import json
from datetime import date, datetime, timedelta, timezone
from itertools import cycle, islice

from tests.support import write_table

NAN, INF = float("nan"), float("inf")
DAYS = [date(2024, 3, day) for day in (4, 5, 6, 8, 11, 18)]

TIMESTAMPS = [
    "2024-03-03T23:30:00Z",
    "2024-03-04T05:00:00+05:30",
    "2024-03-10T02:30:00",
    "2024-03-10 02:30:00.120000",
    "2024-11-03T06:30:00.5Z",
    "2024-02-29",
    "2023-02-29",
    "2024-03-01T10:15-0800",
    "2023-01-31T23:59:59.999999-01",
    "2024",
    "10:30",
    "3 days ago",
    "",
    None,
]
TITLES = [
    "Data Engineer",
    "data-engineer!",
    "C++ Developer (Sr.)",
    "Ingénieur ML",
    "エンジニア",
    "",
    None,
]
LOCATIONS = [
    None,
    "",
    "New York, NY",
    "U.S. only",
    "Ulsan, Korea",
    "Sydney, Australia",
    "Kyiv, Ukraine",
    "London, United Kingdom",
    "Flexible / Remote",
    "Remotely, Chile",
    "Remote, US",
    "Berlin, GERMANY",
    "boston, ma",
    "Paris,France",
    "Paris, ",
    "Lyon, France",
    "USA",
]
COMPANIES = ["Acme", " acme ", "ACME", "Globex", "", " ", None, "Ünï"]
TAGS = [
    None,
    [],
    ["SQL", " sql", "python", None, ""],
    ["python", "Ünï", "sql"],
    [f"skill{i}" for i in range(70)] + ["sql"],
    [f"skill{i}" for i in range(20, 110)],
]
TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "<p> </p>",
    "<p>The ML</p><p>team</p> ml\tSTATISTICS ml, ml",
    "1 < 2 and 3 > 2 <b",
    "<a\nhref='x'>R&amp;D</a> forecasting 🚀 x² 3rd\u00a0place $1",
    'Say "hi"; then,\r\nleave \\ or \\"stay\\" ',
    "  leading and  double spaces",
    "the OUR The",
    "senior data data data engineer\n",
    "#junior\rdata",
    '"',
]
NUMERIC_STRINGS = ["95.5", " 650 ", "12", "-1", "+1e2", ".5", "7.", "400"]
AMOUNTS = [*NUMERIC_STRINGS, "n/a", "", None, "NaN", "95k", "95,5", "95d", "1e999"]
SALARY_BOUNDS = [
    (50e3, 70001.0),
    (None, 1.0),
    (NAN, 1.0),
    (1.0, INF),
    (90e3, 10e3),
    (0.0, 0.0),
    (-5.0, 12.5),
    (1e5, 2e5),
]


def write_tables(output_dir):
    tables = {
        "flat_offers": _make_flat_offers(),
        "nested_offers": _make_nested_offers(),
        "feed_pages": feed_pages(),
        "feed_replies": _make_feed_replies(),
        "salary_averages": [
            (3 * n + 2, *row) for n, row in enumerate(_cycle_rows(260, TEXTS, AMOUNTS))
        ],
        "salary_ranges": [
            (5 * n, text, *bounds)
            for n, (text, bounds) in enumerate(_cycle_rows(110, TEXTS, SALARY_BOUNDS))
        ],
        "offer_ratings": _make_ratings(),
        "validation_scores": _make_scores(),
        "stop_words": [("The",), ("the",), ("OUR",), ("and",)],
    }
    for name, rows in tables.items():
        write_table(output_dir / f"{name}.parquet", name, rows)


def _cycle_rows(num_rows, *column_values):
    return list(islice(zip(*map(cycle, column_values)), num_rows))


def _make_flat_offers():
    source_ids = [1, 2, 3, None, 4, 5, 6, 7, 8, 9, 10]
    rows = _cycle_rows(
        150,
        DAYS[:5],
        source_ids,
        TIMESTAMPS,
        TITLES[:5] + TITLES[1:],
        LOCATIONS,
        TAGS,
        COMPANIES,
        TEXTS,
    )
    # One offer reposted with alternately a new timestamp and a new source ID, chaining 40 IDs together.
    repost_chain = [
        (
            DAYS[step % 5],
            100 + step // 2,
            f"2024-01-01T00:00:{(step + 1) // 2:02d}Z",
            "Renewed",
            "Oslo",
            None,
            "A",
            "x",
        )
        for step in range(80)
    ]
    return [(1000 - i, *row) for i, row in enumerate(rows + repost_chain)]


def _make_nested_offers():
    def to_name_structs(names):
        return names and [
            None if name is None and len(names) % 2 else {"name": name}
            for name in names
        ]

    locations = [
        None,
        [],
        [None],
        [None, "Oslo"],
        ["Paris, France", "Madrid, Spain"],
        *([location] for location in LOCATIONS),
    ]
    companies = [None, *({"name": name} for name in COMPANIES)]
    days = [DAYS[0], *DAYS[2:]]
    source_ids = [1, 2, None, 50]
    rows = _cycle_rows(
        130,
        days,
        source_ids,
        TIMESTAMPS[:-1],
        TITLES,
        map(to_name_structs, locations),
        map(to_name_structs, TAGS),
        companies,
        TEXTS,
    )
    return [(i, *row) for i, row in enumerate(rows)]


def feed_pages():
    nested = {
        "id": 1,
        "publication_date": TIMESTAMPS[0],
        "name": "Data Engineer",
        "locations": [{"name": "Paris, France"}, None, {"name": 7}, "Oslo"],
        "tags": ["plain", {"name": "object"}, None, 3, {"name": False}],
        "company": {"name": "Acme"},
        "contents": "<p>Línea\n“two” 🚀</p>",
        "extra": {"deep": [1.5, None, True]},
    }
    mistyped = {
        "id": "2",
        "publication_date": 20240304,
        "name": 5,
        "locations": "Oslo",
        "company": "Acme",
        "tags": {},
    }
    flat = {
        "date_posted": TIMESTAMPS[1],
        "role": "Data-Engineer",
        "keywords": ["sql", 1, None],
        "text": "senior",
        "x": None,
    }

    def make_page(*results, **json_options):
        return json.dumps({"results": list(results)}, **json_options)

    responses = [
        ("nested", 1, 200, make_page(flat)),
        (
            "nested",
            1,
            200,
            make_page(
                nested,
                None,
                "text",
                json.dumps(nested),
                [nested],
                mistyped,
                {},
                indent=1,
            ),
        ),
        ("nested", 1, 503, make_page(mistyped)),
        ("nested", 1, 200, make_page(nested)[:-9]),
        ("nested", 2, 200, make_page(nested, nested)),
        ("nested", 2, 200, make_page()),
        ("nested", 4, None, None),
        (
            "flat",
            1,
            200,
            make_page(
                flat, {**flat, "keywords": "a,b", "role": None}, ensure_ascii=False
            ),
        ),
        (
            "flat",
            2,
            200,
            '{"results": [{"role": 1, "role": "Twice", "date_posted": "2024-03-01"}]}',
        ),
        ("flat", 3, 200, make_page(flat) + " trailing"),
        ("flat", 3, 200, make_page(flat) + "," + make_page(flat)),
        ("flat", 3, 200, "[" + make_page(flat) + "]"),
        ("flat", 3, 200, "{'results': []}"),
        ("flat", 3, 200, '{"results": null}'),
        ("flat", 3, 200, '{"results": "[]"}'),
        ("flat", 3, 200, '{"results": {"count": 0}}'),
        ("flat", 3, 200, '{"detail": "no"}'),
        ("flat", 3, 200, "<html>"),
        ("flat", 3, 200, ""),
        ("flat", 3, 200, None),
        ("other", 1, 200, make_page(flat)),
    ]
    midnight = datetime(2024, 4, 15, tzinfo=timezone.utc)
    rows = [
        (
            response_id,
            feed,
            midnight + timedelta(minutes=response_id // 2),
            page_no,
            status,
            body,
        )
        for response_id, (feed, page_no, status, body) in enumerate(responses)
    ]
    previous_day_row = (
        99,
        "flat",
        midnight - timedelta(microseconds=1),
        1,
        200,
        make_page({**flat, "text": None}),
    )
    return [*reversed(rows), rows[1], rows[2], previous_day_row]


def _make_feed_replies():
    day = date(2024, 4, 15)
    next_day = date(2024, 4, 16)
    valid_body = '{"results": [{"name": "A"}, null, 3, {"role": "B"}]}'
    other_body = '{"results": [{"name": "C"}]}'
    responses = [
        ("nested", day, 3, 1, 200, "<html>maintenance</html>"),
        ("nested", day, 3, 2, 503, valid_body),
        ("nested", day, 3, 2, 200, valid_body),
        ("flat", day, 3, 1, 200, valid_body + " trailing"),
        ("flat", day, 3, 3, 200, valid_body),
        ("flat", next_day, 1, 1, 200, valid_body),
        ("flat", next_day, 1, 2, 200, other_body),
        ("flat", next_day, 2, 1, 200, '{"results": []}'),
        ("flat", next_day, 3, 1, None, None),
        ("flat", next_day, 5, 2, 200, other_body),
    ]
    return [(i, *response) for i, response in enumerate(responses)]


def _make_ratings():
    ratings = [9.0, None, NAN, 9.0, INF, 1.5, 7.0]
    votes = [50_001, 50_000, 10**9, None]
    rows = _cycle_rows(60, ["b", "a", None, "É", "a"], DAYS[:2], ratings, votes)
    return [*rows, ("z", DAYS[2], NAN, 1), ("y", DAYS[3], None, 60_000)]


def _make_scores():
    start = datetime(2024, 3, 9, 23, tzinfo=timezone.utc)
    salaries = [
        0.0,
        250_000.0,
        250_000.5,
        900_000.0,
        None,
        55_000.0,
        NAN,
        61_000.0,
        105_000.0,
    ]
    predictions = [-100.0, 250_000.0, 10_000.0, INF, 58_000.5, None, 120_000.0]
    rows = [("varied", *pair) for pair in _cycle_rows(90, salaries, predictions)]
    rows += [("constant", salary, 105_000.0) for salary in salaries * 3]
    rows += [("copies", 70_000.0, 80_000.0)] * 37 + [
        ("copies", 1.0, 2.0),
        ("single", 5.0, 6.0),
        ("blank", None, 1.0),
    ]
    rows += [("three", 1.0, 3.0)] * 3
    return [
        (n % 7, model, start + timedelta(hours=n % 30), *pair)
        for n, (model, *pair) in enumerate(rows)
    ]
