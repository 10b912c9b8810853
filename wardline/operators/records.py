"""Deduplicate overlapping snapshots to one record per county and week.

The feed resends a record in every snapshot for weeks, sometimes with revisions. Aggregating raw rows
would count it many times, so analyses start from `current_records` instead.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.functions import values
from wardline.operators.cleaning import conform_to_schema
from wardline.operators.ranking import first_per_group
from wardline.schema import ADMISSIONS, FIELDS

RECORD_KEY = ("fips_code", "week")


def parse_week(df: DataFrame) -> Column:
    """Return the UTC date of `week_end_date`, which may be a raw string or a timestamp."""
    is_string = dict(df.dtypes)["week_end_date"] == "string"
    return F.to_date(
        values.timestamp("week_end_date") if is_string else "week_end_date"
    )


def with_record_key(df: DataFrame) -> DataFrame:
    """Trim `fips_code`, add `week`, and drop rows where either is missing."""
    # The explode blocks predicate pushdown, so the filter does not parse each date a second time.
    with_week_df = df.withColumn("week", F.explode(F.array(parse_week(df))))
    return with_week_df.withColumn("fips_code", values.trimmed("fips_code")).filter(
        "fips_code <> '' AND week IS NOT NULL"
    )


def get_latest_records(keyed_df: DataFrame) -> DataFrame:
    """Return each county-week's row from its latest snapshot, breaking ties by highest `record_id`."""
    return first_per_group(
        keyed_df, RECORD_KEY, [F.desc("snapshot_at"), F.desc("record_id")]
    )


def get_earliest_records(keyed_df: DataFrame) -> DataFrame:
    """Return each county-week's row from its earliest snapshot, breaking ties by lowest `record_id`."""
    return first_per_group(
        keyed_df, RECORD_KEY, [F.asc("snapshot_at"), F.asc("record_id")]
    )


def get_latest_reported_records(keyed_df: DataFrame) -> DataFrame:
    """Return each county-week's typed row with the latest report date, breaking ties by highest admission count.

    Used to deduplicate stored rows, which no longer carry their source snapshot.
    """
    priority_cols = ("report_date", ADMISSIONS)
    sort_cols = [
        *priority_cols,
        *(name for name in FIELDS if name not in priority_cols),
    ]
    return first_per_group(
        keyed_df, RECORD_KEY, [F.desc_nulls_last(name) for name in sort_cols]
    )


def current_records(raw_df: DataFrame) -> DataFrame:
    """Return the latest record for each county-week, cast to the declared schema.

    All values come from the same source record. Strings are cast only after deduplication,
    and Catalyst prunes the columns that the caller does not use.
    """
    return conform_to_schema(
        get_latest_records(with_record_key(raw_df)),
        keep=("week", "record_id", "snapshot_at"),
    )


def merge_records(stored_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Upsert raw snapshots from `incoming_df` into the typed rows of `stored_df`, one row per county-week.

    An incoming record is applied only if its key is new or it was reported strictly later, so the
    merge is idempotent. `outcome` is 'inserted', 'updated' or 'kept'.
    """
    old_df = get_latest_reported_records(with_record_key(stored_df)).select(
        *RECORD_KEY, F.struct(*FIELDS).alias("old")
    )
    new_df = current_records(incoming_df).select(
        *RECORD_KEY, F.struct(*FIELDS).alias("new")
    )
    outcome = F.expr("""CASE WHEN old IS NULL THEN 'inserted'
                WHEN new.report_date > old.report_date
                  OR (new.report_date IS NOT NULL AND old.report_date IS NULL) THEN 'updated'
                ELSE 'kept' END""")
    joined_df = old_df.join(new_df, list(RECORD_KEY), "full").withColumn(
        "outcome", outcome
    )
    return joined_df.selectExpr(
        "week", "outcome", "IF(outcome = 'kept', old, new) AS winner"
    ).select("week", "outcome", "winner.*")
