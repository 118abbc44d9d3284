"""Job reporting: small summary reports and incident logs of any size."""

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from molinete.sources import files
from molinete.sources.json_files import write_json_lines

log = logging.getLogger(__name__)

MAX_LOGGED_LINES = 20


def write_report(spark: SparkSession, path: str, **results: object) -> None:
    """Log a small set of results and write them to a JSON file."""
    for name, value in results.items():
        log.info("%s: %s", name, value)
    files.write_json_record(spark, path, results)


def log_incidents(df: DataFrame, folder: str) -> int:
    """Write the rows to `folder` as JSON Lines, log a summary and return the row count."""
    observation = Observation()
    write_json_lines(df.observe(observation, F.count("*").alias("rows")), folder)
    count = observation.get["rows"]
    if count:
        log.warning("%d incidents are listed in %s", count, folder)
    if count and log.isEnabledFor(logging.INFO):
        for line in df.sparkSession.read.text(folder).head(MAX_LOGGED_LINES):
            log.info("Incident: %s", line.value)
    return count
