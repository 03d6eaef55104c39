"""Ad hoc SQL queries over the offers."""

from __future__ import annotations

from pyspark.sql import DataFrame

VIEW_NAME = "job"

OFFERS_PER_LOCATION = """
    SELECT feed, location, count(*) AS offers, count(DISTINCT company) AS companies,
           min(date) AS first_date, max(date) AS last_date
    FROM job
    GROUP BY feed, location
"""


def run_sql(offers: DataFrame, statement: str) -> DataFrame:
    """Register ``offers`` as the temporary view ``job`` and run an arbitrary SQL statement."""
    offers.createOrReplaceTempView(VIEW_NAME)
    return offers.sparkSession.sql(statement)
