"""Registry of reports by name, for the CLI and for callers that select a report at runtime."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from wardline.plans import (
    admission_reports,
    history_reports,
    model_reports,
    raw_zone_reports,
    record_reports,
    serving_reports,
)

Report = Callable[[SparkSession, str], DataFrame]

REPORTS: dict[str, Report] = {
    name: function
    for module in (
        raw_zone_reports,
        record_reports,
        serving_reports,
        history_reports,
        admission_reports,
        model_reports,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
