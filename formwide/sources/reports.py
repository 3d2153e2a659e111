"""Log a job's data quality issues and metrics, and save them as ``_report.json`` in its output folder."""

import json
import logging
from collections.abc import Mapping

from pyspark.sql import SparkSession

from formwide.sources import files

logger = logging.getLogger(__name__)

REPORT_NAME = "_report.json"


def write_report(
    spark: SparkSession,
    folder: str,
    problems: Mapping | None = None,
    figures: Mapping | None = None,
) -> None:
    """Write the report, logging ``problems`` as warnings (unless empty or zero) and ``figures`` at info level."""
    problems, figures = problems or {}, figures or {}
    for name, value in problems.items():
        if value:
            logger.warning("%s: %s", name.replace("_", " "), value)
    for name, metric in figures.items():
        logger.info("%s: %s", name.replace("_", " "), metric)
    report = json.dumps({**figures, **problems}, indent=2, ensure_ascii=False)
    files.write_text(spark, f"{folder}/{REPORT_NAME}", report)


def read_report(spark: SparkSession, folder: str) -> dict:
    """Read the report saved in an output folder."""
    return json.loads(files.read_text(spark, f"{folder}/{REPORT_NAME}"))
