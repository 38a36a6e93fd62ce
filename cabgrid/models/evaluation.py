"""Report model and baseline metrics on held-out rides."""

import json
import logging

from pyspark.sql import Column, DataFrame

from cabgrid.files import Folder

log = logging.getLogger(__name__)

REPORT_FILE = "evaluation.json"

Metrics = dict[str, float | None]


def report_metrics(predictions: DataFrame, path: str, **aggs: Column) -> Metrics:
    """Compute the metrics, log them and write them to the model directory."""
    metrics = (
        predictions.agg(*(expr.alias(name) for name, expr in aggs.items()))
        .first()
        .asDict()
    )
    Folder(predictions.sparkSession, path).write_text(
        REPORT_FILE, json.dumps(metrics) + "\n"
    )
    log.info("evaluated %s: %s", path, metrics)
    return metrics
