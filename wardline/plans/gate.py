"""Refresh with a data quality gate that quarantines snapshots with too few records or too many null counts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardline.functions import values
from wardline.operators.cleaning import clean
from wardline.operators.trends import sorted_array_median
from wardline.schema import ADMISSIONS, FIELDS
from wardline.sources import catalog, datasets, scratch

BASELINE_SNAPSHOTS = 5

_VERDICT_SQL = """
    CASE WHEN 2 * records < baseline THEN 'short'
         WHEN 5 * null_admissions > records THEN 'blank'
         ELSE 'released'
    END"""


def validate_snapshots(raw: DataFrame) -> DataFrame:
    """Return each snapshot's `records`, `null_admissions`, `baseline` and `verdict`.

    The baseline is the median row count of the previous five snapshots, so later ones never change a verdict.
    A snapshot is 'short' if under half the baseline, otherwise 'blank' if over 20% of its counts are null or non-numeric.
    """
    counts_df = raw.groupBy("snapshot_at").agg(
        F.count("*").alias("records"),
        F.count_if(values.number(ADMISSIONS).isNull()).alias("null_admissions"),
    )
    # An unpartitioned window is safe here because there is only one row per snapshot.
    baseline_window = Window.orderBy("snapshot_at").rowsBetween(-BASELINE_SNAPSHOTS, -1)
    windowed_df = counts_df.withColumn(
        "recent", F.sort_array(F.collect_list("records").over(baseline_window))
    )
    baseline = F.when(F.size("recent") > 0, sorted_array_median("recent")).cast(
        "double"
    )
    return (
        windowed_df.withColumn("baseline", baseline)
        .drop("recent")
        .withColumn("verdict", F.expr(_VERDICT_SQL))
    )


def refresh_with_quality_gate(
    raw: DataFrame, table: str, quarantine_folder: str
) -> DataFrame:
    """Overwrite the table with cleaned rows from valid snapshots, and the quarantine with all other rows.

    Both keep `snapshot_at`; the quarantine also keeps the raw text and the verdict. Returns the output
    of `validate_snapshots` with `served_rows` and `held_rows`, counted from the written outputs.
    """
    validation_df = scratch.materialize(validate_snapshots(raw), "verdicts")
    labeled_df = raw.join(validation_df.select("snapshot_at", "verdict"), "snapshot_at")
    quarantined_df = datasets.replace(
        labeled_df.filter("verdict <> 'released'"), quarantine_folder
    )
    published_df = catalog.publish(
        clean(labeled_df.filter("verdict = 'released'")).select(*FIELDS, "snapshot_at"),
        table,
    )
    for output_df, count_col in (
        (published_df, "served_rows"),
        (quarantined_df, "held_rows"),
    ):
        counts_df = output_df.groupBy("snapshot_at").agg(F.count("*").alias(count_col))
        validation_df = validation_df.join(counts_df, "snapshot_at", "left").fillna(
            0, count_col
        )
    return validation_df
