"""Search outputs: the persistent table of current offers, and bulk documents for a search index."""

from __future__ import annotations

import base64
import json
import os
import urllib.error
import urllib.request
from collections.abc import Callable
from dataclasses import dataclass
from typing import IO, Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlake.operators.offers import INGESTION_ORDER, get_latest_offers, offer_key
from offerlake.scratch import materialize_table
from offerlake.sources.bulk_sink import BATCH_BYTES, send_bulk_entries
from offerlake.sources.keyed_table import KeyedTable
from offerlake.sources.lake import BULK_FILES, COMBINED_OFFERS, Days, Lake, WriteResult

INDEX_NAME = "jobs"
DOCUMENT_FIELDS = [
    "date",
    "name",
    "location",
    "tags",
    "company",
    "content",
    "description",
]
USER_ENV_VAR = "OFFERLAKE_SEARCH_USER"
PASSWORD_ENV_VAR = "OFFERLAKE_SEARCH_PASSWORD"

# Size, in 64-bit words, of the bitmap that flags ids duplicated within a day.
_DUPLICATE_BITMAP_WORDS = 1 << 19

_DOCUMENT_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'",
}


class BulkSender(Protocol):
    """Client interface for a search cluster. Instances are serialized and called on the executors."""

    def create_index(self, index: str) -> bool:
        """Create the index if it does not exist, and return whether it was created."""

    def __call__(self, body: str) -> None:
        """Send one bulk request body, and raise if any of its documents is rejected."""


def search_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of current offers: the latest ingested offer per id, plus all offers without an id.

    An id starts with the publication year, so segmenting by that year means an offer never changes segment.
    """
    segment = F.coalesce(
        F.substring("_id", 1, 4),
        F.concat(F.lit("noid"), F.date_format("fetch_day", "yyyy")),
    )
    return KeyedTable(
        spark,
        path,
        COMBINED_OFFERS.schema,
        key=offer_key(),
        order=INGESTION_ORDER,
        segment=segment,
    )


def with_bulk_lines(offers: DataFrame, index: str = INDEX_NAME) -> DataFrame:
    """Add each offer's bulk ``action`` and ``document``. The document includes ``prediction`` if the column exists."""
    fields = DOCUMENT_FIELDS + (
        ["prediction"] if "prediction" in offers.columns else []
    )
    target = F.struct(F.lit(index).alias("_index"), F.col("_id"))
    return offers.withColumns(
        {
            "action": F.to_json(
                F.struct(target.alias("index")), {"ignoreNullFields": "true"}
            ),
            "document": F.to_json(F.struct(*fields), _DOCUMENT_JSON_OPTIONS),
        }
    )


def write_bulk_files(
    lake: Lake, offers: DataFrame, days: Days | None = None, index: str = INDEX_NAME
) -> WriteResult:
    """Overwrite the days' bulk files. Loading them in day and file name order leaves the latest offer per id.

    Only offers that share an id within a day need ordering, so the rest are written without a shuffle.
    Duplicate ids are flagged by hash in a fixed-size bitmap; a false positive only causes that offer to be
    shuffled too. Flagged offers are range-partitioned by ingestion order, which keeps files evenly sized
    even when ids are skewed.
    """
    id_hash = F.xxhash64("fetch_day", "_id")
    word_index = F.pmod(F.shiftright(id_hash, 6), F.lit(_DUPLICATE_BITMAP_WORDS))
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), id_hash.bitwiseAND(63).cast("int")
    )
    id_counts = (
        offers.filter(F.col("_id").isNotNull())
        .groupBy(word_index.alias("_word"), bit_mask.alias("_bit"), id_hash)
        .count()
    )
    duplicate_bitmap = materialize_table(
        id_counts.filter("count > 1")
        .groupBy("_word")
        .agg(F.bit_or("_bit").alias("_bits"))
    )

    joined = offers.join(
        F.broadcast(duplicate_bitmap.rows), word_index == F.col("_word"), "left"
    )
    is_duplicate = F.coalesce("_bits", F.lit(0)).bitwiseAND(bit_mask) != 0
    duplicates = joined.filter(is_duplicate).repartitionByRange(*INGESTION_ORDER)
    sorted_offers = (
        joined.filter(~is_duplicate)
        .union(duplicates)
        .sortWithinPartitions(*INGESTION_ORDER)
    )
    lines = with_bulk_lines(sorted_offers, index).select(
        "fetch_day", F.concat_ws("\n", "action", "document").alias("value")
    )
    write_result = lake.replace(BULK_FILES, lines, days)
    duplicate_bitmap.discard()
    return write_result


def send_bulk(
    offers: DataFrame,
    sender: BulkSender,
    index: str = INDEX_NAME,
    batch_bytes: int = BATCH_BYTES,
    connections: int | None = None,
) -> int:
    """Send offers from the executors in requests of about ``batch_bytes``, and return the number of offers sent.

    ``sender`` first creates the index if it is missing, and any exception it raises fails the job. Only the
    latest offer per id is sent, since it would overwrite the others in the index anyway. Requests can then
    be sent in any order, and duplicate ids cannot skew a task. A retried task resends its offers.
    """
    sender.create_index(index)
    latest_offers = with_bulk_lines(get_latest_offers(offers), index)
    entries = latest_offers.select(
        F.concat("action", F.lit("\n"), "document", F.lit("\n")).alias("entry")
    )
    return send_bulk_entries(
        entries.coalesce(connections) if connections else entries, sender, batch_bytes
    )


def delete_action(index: str = INDEX_NAME) -> Column:
    """Build the bulk action that deletes a row's ``_id`` from the index; null if ``_id`` is null."""
    target = F.struct(F.lit(index).alias("_index"), F.col("_id"))
    return F.when(F.col("_id").isNotNull(), F.to_json(F.struct(target.alias("delete"))))


def send_deletes(offers: DataFrame, sender: BulkSender, index: str = INDEX_NAME) -> int:
    """Delete the offers' ids from the index through ``sender``, and return the number of actions sent."""
    return send_bulk_entries(
        offers.select(
            F.concat(delete_action(index), F.lit("\n")).alias("entry")
        ).dropna(),
        sender,
    )


@dataclass(frozen=True)
class BulkEndpoint:
    """A sender that posts to a search cluster's bulk URL, such as ``https://host:9200/_bulk``.

    Credentials are read from the environment at request time, and certificates are verified.
    """

    url: str
    timeout: float = 120.0
    open_url: Callable[..., IO[bytes]] = urllib.request.urlopen

    def create_index(self, index: str = INDEX_NAME) -> bool:
        """Create the index if missing, for clusters without index auto-creation. Return whether it was created."""
        url = f"{self.url.partition('/_bulk')[0].removesuffix('/' + index)}/{index}"
        try:
            self._request("HEAD", url)
        except urllib.error.HTTPError as http_error:
            if http_error.code != 404:
                raise
            self._request("PUT", url)
            return True
        return False

    def __call__(self, body: str) -> None:
        response = json.loads(self._request("POST", self.url, body.encode()))
        # A bulk request returns a success status even if individual documents were rejected.
        if response.get("errors"):
            errors = [
                result["error"]
                for item in response["items"]
                for result in item.values()
                if "error" in result
            ]
            raise RuntimeError(
                f"{len(errors)} documents were rejected, the first with {errors[0]}"
            )

    def _request(self, method: str, url: str, body: bytes | None = None) -> bytes:
        request = urllib.request.Request(
            url, body, {"Content-Type": "application/x-ndjson"}, method=method
        )
        user = os.getenv(USER_ENV_VAR)
        if user:
            credentials = base64.b64encode(
                f"{user}:{os.getenv(PASSWORD_ENV_VAR, '')}".encode()
            ).decode()
            request.add_unredirected_header("Authorization", f"Basic {credentials}")
        with self.open_url(request, timeout=self.timeout) as response:
            return response.read()
