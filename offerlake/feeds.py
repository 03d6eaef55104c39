"""Request settings and record schemas for the two job feeds."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from offerlake.functions.json_values import as_list, as_string, member
from offerlake.functions.places import join_place_names


@dataclass(frozen=True)
class Feed:
    """A source of job offers.

    ``members`` maps each relevant JSON field to the function that parses it into its
    declared type. ``project`` maps the parsed record to the columns shared by all feeds.
    """

    name: str
    title_member: str
    members: dict[str, Callable[[Column], Column]]
    project: Callable[[], dict[str, Column]]
    query: tuple[tuple[str, str], ...] = ()
    token_variable: str | None = None


def _as_name_struct(value: Column) -> Column:
    return F.struct(as_string(member(value, "name")).alias("name"))


def _as_name_struct_list(value: Column) -> Column:
    return F.transform(as_list(value), _as_name_struct)


def _as_tag_list(value: Column) -> Column:
    """Normalize tags, which may be objects or plain strings, to structs with a ``name`` field."""
    return F.transform(
        as_list(value),
        lambda tag: F.struct(
            F.coalesce(as_string(tag), _as_name_struct(tag)["name"]).alias("name")
        ),
    )


def _as_string_list(value: Column) -> Column:
    return F.transform(as_list(value), as_string)


NESTED = Feed(
    name="nested",
    title_member="name",
    members={
        "publication_date": as_string,
        "name": as_string,
        "locations": _as_name_struct_list,
        "tags": _as_tag_list,
        "company": _as_name_struct,
        "contents": as_string,
    },
    project=lambda: {
        "published": F.col("publication_date"),
        "name": F.col("name"),
        "place": join_place_names(F.col("locations")),
        "tags": F.col("tags.name"),
        "company": F.col("company.name"),
        "content": F.col("contents"),
    },
)

FLAT = Feed(
    name="flat",
    title_member="role",
    members={
        "date_posted": as_string,
        "role": as_string,
        "location": as_string,
        "keywords": _as_string_list,
        "company_name": as_string,
        "text": as_string,
    },
    project=lambda: {
        "published": F.col("date_posted"),
        "name": F.col("role"),
        "place": F.col("location"),
        "tags": F.col("keywords"),
        "company": F.col("company_name"),
        "content": F.col("text"),
    },
    query=(("sort_by", "relevance"),),
    token_variable="OFFERLAKE_FLAT_TOKEN",
)

FEEDS = (NESTED, FLAT)
