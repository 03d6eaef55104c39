"""Read and write the two CSV formats used for salary training data."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlake.sources.quoted_records import read_quoted_records

# Quoted fields may span lines and escape quotes by doubling them; backslash and NUL are ordinary characters.
_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# An unquoted empty field is null. Spark would also read a quoted empty field as null unless
# ``nullValue`` is overridden, so it is set to a pair of Unicode non-characters.
_NULL_SENTINEL = "\ufdd0\ufdd1"
# ``from_csv`` treats U+FFFF as a line ending, so it is replaced with another such pair during parsing.
_LINE_END = "\uffff"
_LINE_END_TEXT = "\ufdd2\ufdd3"


@dataclass(frozen=True)
class SalaryFileFormat:
    """A CSV format: its separator, and a mapping from column name to header name and data type."""

    separator: str
    columns: dict[str, tuple[str, str]]

    def write(self, records: DataFrame, path: str) -> None:
        """Write records and their ``line_no`` to a new directory of files in this format."""
        output_cols = [
            F.col(name).alias(header) for name, (header, _) in self.columns.items()
        ]
        records.select("line_no", *output_cols).write.csv(
            path, sep=self.separator, **_CSV_OPTIONS
        )

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """Read a file or directory into ``line_no`` and the declared columns.

        Columns are matched by header name, so column order and extra columns are ignored. Values that cannot
        be cast become null. Without a ``line_no`` column, each record gets the line number on which it starts.
        All files must have the same header. Even a single file is parsed in parallel.
        """
        options = {**_CSV_OPTIONS, "sep": self.separator, "nullValue": _NULL_SENTINEL}
        raw_header = spark.read.options(**options, multiLine="true").csv(path).columns
        header = [name.strip() for name in raw_header]
        missing = [name for name, _ in self.columns.values() if name not in header]
        if missing:
            raise ValueError(
                f"{path} lacks the columns {missing}; its header is {header}"
            )

        text = F.replace("record", F.lit(_LINE_END), F.lit(_LINE_END_TEXT))
        if raw_header[-1].endswith("\r"):
            text = F.regexp_replace(text, r"\r\z", "")
        fields = F.from_csv(
            text, ", ".join(f"_{index} string" for index in range(len(header))), options
        )
        # The explode only prevents each filter on a field from re-parsing the record.
        records = read_quoted_records(spark, path, self.separator).withColumn(
            "fields", F.explode(F.array(fields))
        )

        def get_field(name: str) -> Column:
            return F.replace(
                F.col("fields")[f"_{header.index(name)}"],
                F.lit(_LINE_END_TEXT),
                F.lit(_LINE_END),
            )

        line_no = (
            get_field("line_no").cast("bigint")
            if "line_no" in header
            else F.col("line_no")
        )
        typed_cols = [
            get_field(source).try_cast(dtype).alias(name)
            for name, (source, dtype) in self.columns.items()
        ]
        return records.select(line_no.alias("line_no"), *typed_cols)


SALARY_BANDS = SalaryFileFormat(
    ";",
    {
        "description": ("description", "string"),
        "sal_low": ("sal_low", "double"),
        "sal_high": ("sal_high", "double"),
    },
)

SALARY_MEANS = SalaryFileFormat(
    ",",
    {
        "job_description": ("Job Description", "string"),
        "avg_salary": ("avg_salary", "string"),
    },
)
