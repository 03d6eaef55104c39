"""Split a page's response body into one raw JSON string per offer, preserving the feed's original text.

Spark's JSON functions would rewrite extreme numbers, ignore trailing text after the first value and reject
very long strings, so this step runs as a batched Python UDF.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from offerlake.session import settings

BATCH_BYTES = 2 << 20

_WHITESPACE = re.compile(r"[ \t\n\r]*")
_SPLIT_RESULT_TYPE = pa.struct(
    {"results": pa.list_(pa.string()), "problem": pa.string()}
)


def limit_body_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit Arrow batches sent to Python to about ``BATCH_BYTES`` for jobs run within this context."""
    return settings(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": str(BATCH_BYTES)}
    )


def split_body(body: Column) -> Column:
    """Parse a body into ``results`` (one JSON line per object, null for other elements) or an error in ``problem``.

    Duplicate keys resolve to the last value. Both fields are null for a null body.
    """
    split_udf = F.arrow_udf(
        split_batches, "struct<results: array<string>, problem: string>"
    )
    # Marked non-deterministic only so that a filter on the result does not parse the bodies again.
    return split_udf.asNondeterministic()(body)


def split_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Parse batches of bodies, flushing about every ``BATCH_BYTES`` since Python strings use up to 4x the memory."""
    for bodies in batches:
        buffer, buffered_chars = [], 0
        for body in bodies:
            text = body.as_py()
            buffer.append((None, None) if text is None else _BodyParser(text).split())
            buffered_chars += len(text or "")
            if buffered_chars >= BATCH_BYTES:
                yield pa.array(buffer, _SPLIT_RESULT_TYPE)
                buffer, buffered_chars = [], 0
        if buffer:
            yield pa.array(buffer, _SPLIT_RESULT_TYPE)


class _BodyParser:
    """Parser for the top two levels of a JSON body that delegates each value to the standard decoder."""

    def __init__(self, text: str) -> None:
        self._text, self._at = text, 0
        self._decode = json.JSONDecoder(
            parse_int=len, parse_float=len, parse_constant=self._refuse
        ).raw_decode

    def split(self) -> tuple[list[str | None] | None, str | None]:
        if not self._text:
            return None, "empty body"
        try:
            parsed = (
                dict(self._items("}", self._member))
                if self._take("{")
                else self._value()
            )
            if self._skip_blanks() < len(self._text):
                self._refuse()
        except ValueError:
            return None, "malformed JSON"
        except RecursionError:
            return None, "nested too deeply"
        if not isinstance(parsed, dict):
            return None, "body is not an object"
        if "results" not in parsed:
            return None, "results is missing"
        return (
            (None, "results is not an array")
            if parsed["results"] is None
            else (parsed["results"], None)
        )

    def _member(self) -> tuple[str, list | None]:
        key = self._value()
        if not isinstance(key, str) or not self._take(":"):
            self._refuse()
        if key == "results" and self._take("["):
            return key, self._items("]", self._element)
        self._value()
        return key, None

    def _element(self) -> str | None:
        start = self._skip_blanks()
        if not isinstance(self._value(), dict):
            return None
        # Line breaks in valid JSON only occur between tokens, so they are safe to replace.
        return self._text[start : self._at].replace("\n", " ").replace("\r", " ")

    def _items(self, closing_token: str, parse_item: Callable[[], Any]) -> list:
        items: list = []
        while not self._take(closing_token):
            if items and not self._take(","):
                self._refuse()
            items.append(parse_item())
        return items

    def _value(self) -> Any:
        value, self._at = self._decode(self._text, self._skip_blanks())
        return value

    def _take(self, token: str) -> bool:
        matched = self._text.startswith(token, self._skip_blanks())
        self._at += matched
        return matched

    def _skip_blanks(self) -> int:
        self._at = _WHITESPACE.match(self._text, self._at).end()
        return self._at

    @staticmethod
    def _refuse(_constant: str = "") -> None:
        raise ValueError("not well-formed JSON")
