"""Brute-force reference implementations of the library's logic in pure Python."""

import json
import re
from collections import Counter
from datetime import datetime, timezone

import numpy as np

from offerlake.functions.places import US_STATE_CODES

_ISO_TIMESTAMP_PATTERN = re.compile(
    r"\d{4}-\d\d-\d\d([T ]\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)?)?"
)


def parse_utc_time(text):
    if text is None or not _ISO_TIMESTAMP_PATTERN.fullmatch(text.strip(" ")):
        return None
    try:
        parsed = datetime.fromisoformat(text.strip(" "))
    except ValueError:
        return None
    return (
        parsed.astimezone(timezone.utc).replace(tzinfo=None)
        if parsed.tzinfo
        else parsed
    )


def build_offer_id(timestamp, title):
    if timestamp is None or title is None:
        return None
    cleaned_title = "".join(char for char in title if char.isascii() and char.isalnum())
    return (
        f"{timestamp:%Y%m%d%H%M%S}"
        + f"{timestamp:%f}".rstrip("0")
        + cleaned_title.lower()
    )


def strip_html(content):
    if content is None:
        return None
    text = ""
    while "<" in content and ">" in content[content.index("<") :]:
        before, _, rest = content.partition("<")
        text = text + before
        content = rest.partition(">")[2]
    return text + content


def extract_country(location):
    if location is None:
        return None
    for label, pattern in [
        ("USA", r"united states|us|u\.s\."),
        ("UK", "united kingdom|uk"),
        ("Remote", "remote"),
    ]:
        if re.search(pattern, location.lower()):
            return label
    bigrams = {location[start : start + 2] for start in range(len(location))}
    return "USA" if bigrams & set(US_STATE_CODES) else location.rpartition(", ")[2]


def tokens(text):
    if text is None or text == "":
        return text if text is None else [""]
    parts = re.split(r"[ \t\n\x0b\f\r]", text.lower())
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def bucket(token):
    """Return the low 18 bits of the token's 32-bit MurmurHash3 with seed 42."""
    mask = 0xFFFFFFFF

    def rotate_left(value, bits):
        return (value << bits | value >> (32 - bits)) & mask

    data, state = token.encode(), 42
    for start in range(0, len(data), 4):
        block = data[start : start + 4]
        state ^= (
            rotate_left(int.from_bytes(block, "little") * 0xCC9E2D51 & mask, 15)
            * 0x1B873593
            & mask
        )
        if len(block) == 4:
            state = (rotate_left(state, 13) * 5 + 0xE6546B64) & mask
    state ^= len(data)
    for shift, factor in [(16, 0x85EBCA6B), (13, 0xC2B2AE35), (16, 1)]:
        state = (state ^ state >> shift) * factor & mask
    return state & 0x3FFFF


def hashed_counts(text):
    return Counter(map(bucket, tokens(text)))


def assert_densities(rows, values_by_key):
    """Assert that sorted ``(*key, point, x, density)`` rows match each key's exact KDE within 0.05% of its peak."""
    non_constant = {
        key: np.array(values)
        for key, values in values_by_key.items()
        if len(set(values)) > 1
    }
    assert Counter(row[:-3] for row in rows) == dict.fromkeys(non_constant, 200)
    for key, values in non_constant.items():
        grid, density = np.array([row[-2:] for row in rows if row[:-3] == key]).T
        bandwidth = values.std(ddof=1) * len(values) ** -0.2
        expected = np.exp(-0.5 * ((grid[:, None] - values) / bandwidth) ** 2).mean(
            axis=1
        ) / (bandwidth * np.sqrt(2 * np.pi))
        assert np.allclose(grid, np.linspace(values.min(), values.max(), 200))
        assert np.abs(density - expected).max() <= 5e-4 * expected.max()


def find_missing_pages(responses):
    max_page_no, valid_pages = {}, set()
    for response in responses:
        if response["feed"] in ("nested", "flat"):
            feed_day = response["feed"], response["fetched_at"].date()
            max_page_no[feed_day] = max(
                max_page_no.get(feed_day, 0), response["page_no"]
            )
            if parse_valid_results(response) is not None:
                valid_pages.add((*feed_day, response["page_no"]))
    return sorted(
        {
            (*feed_day, page)
            for feed_day, last_page in max_page_no.items()
            for page in range(1, last_page + 1)
        }
        - valid_pages
    )


def expected_landed_offers(responses):
    """Map ``(feed, day_key, page_no, position)`` to ``(response_id, offer)`` for the given page log rows."""
    pages = {}
    for response in sorted(
        responses, key=lambda row: (row["fetched_at"], row["response_id"])
    ):
        results = parse_valid_results(response)
        if results is not None and response["feed"] in ("nested", "flat"):
            pages[
                response["feed"],
                f"{response['fetched_at']:%Y%m%d}",
                response["page_no"],
            ] = (response["response_id"], results)
    return {
        (*page_key, position): (response_id, offer)
        for page_key, (response_id, results) in pages.items()
        for position, offer in enumerate(results, 1)
        if isinstance(offer, dict)
    }


def assert_landed(rows, responses, feeds):
    """Assert that raw zone rows match :func:`expected_landed_offers`, ignoring JSON formatting."""
    expected = {
        key: record
        for key, record in expected_landed_offers(responses).items()
        if key[0] in feeds
    }
    keys = [
        (row.get("feed", feeds[0]), row["day_key"], row["page_no"], row["position"])
        for row in rows
    ]
    assert sorted(keys) == sorted(expected)
    for key, row in zip(keys, rows):
        response_id, offer = expected[key]
        title = get_typed_field(offer, "name" if key[0] == "nested" else "role", str)
        assert (row["response_id"], row["title"], json.loads(row["offer"])) == (
            response_id,
            title,
            offer,
        )
        assert "\n" not in row["offer"]


def parse_valid_results(response):
    try:
        page = json.loads(response["body"])
    except (TypeError, ValueError):
        return None
    return get_typed_field(page, "results", list) if response["status"] == 200 else None


def get_typed_field(record, name, expected_type):
    value = record.get(name) if isinstance(record, dict) else None
    return value if isinstance(value, expected_type) else None


def normalize_offer(feed, offer):
    """Return ``(date, name, location, tags, company, content, _id, description)`` for a raw JSON offer."""
    if feed == "flat":
        published, name, location, company, content = (
            get_typed_field(offer, field, str)
            for field in ("date_posted", "role", "location", "company_name", "text")
        )
        tags = get_typed_field(offer, "keywords", list)
        tags = tags and [tag if isinstance(tag, str) else None for tag in tags]
    else:
        published, name, content = (
            get_typed_field(offer, field, str)
            for field in ("publication_date", "name", "contents")
        )
        location_names = [
            get_typed_field(entry, "name", str)
            for entry in get_typed_field(offer, "locations", list) or []
        ]
        location = ", ".join(name for name in location_names if name is not None)
        company = get_typed_field(offer.get("company"), "name", str)
        tags = get_typed_field(offer, "tags", list)
        tags = tags and [
            tag if isinstance(tag, str) else get_typed_field(tag, "name", str)
            for tag in tags
        ]
    timestamp = parse_utc_time(published)
    return (
        timestamp,
        name,
        extract_country(location),
        tags,
        company,
        content,
        build_offer_id(timestamp, name),
        strip_html(content),
    )


def expected_search_rows(responses):
    """Return the expected search table rows for the logged responses, without predictions."""
    latest_by_id = {}
    for landing_key, (_, offer) in sorted(
        expected_landed_offers(responses).items(),
        key=lambda item: (item[0][1], item[0]),
    ):
        row = normalize_offer(landing_key[0], offer)
        latest_by_id[row[6] or landing_key] = (*landing_key, *row)
    return list(latest_by_id.values())
