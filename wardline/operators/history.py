"""Feed history analysis: duplicates, revisions, delays and gaps. Inputs are raw snapshot records.

Duplicates are always aggregated before a window function is applied. A county-week window therefore
holds at most one row per snapshot, and the unpartitioned window holds one row per snapshot.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wardline.functions import calendar, values
from wardline.operators.records import RECORD_KEY, get_earliest_records, with_record_key
from wardline.schema import ADMISSIONS, FIELDS, LEVEL
from wardline.sources import scratch


def _snapshot_window(*partition_cols: str) -> WindowSpec:
    return Window.partitionBy(*partition_cols).orderBy("snapshot_at")


def _last_in_snapshot(col_name: str) -> Column:
    return F.max_by(col_name, "record_id").alias(col_name)


def _get_published_counts(raw_df: DataFrame) -> DataFrame:
    """Return the published `admissions` count for each county-week and snapshot."""
    counts_df = with_record_key(raw_df).withColumn(
        "admissions", values.whole_number(ADMISSIONS)
    )
    return counts_df.groupBy(*RECORD_KEY, "snapshot_at").agg(
        _last_in_snapshot("admissions")
    )


def _add_fingerprint(raw_df: DataFrame) -> DataFrame:
    """Return keyed rows with a digest of their raw text, split into two primitive columns to allow hash aggregation."""
    hashed_df = raw_df.withColumn("digest", values.fingerprint(FIELDS))
    return with_record_key(hashed_df).select(
        *RECORD_KEY, "snapshot_at", "record_id", "digest.*"
    )


def count_by_snapshot(raw_df: DataFrame) -> DataFrame:
    """Count records and counties per snapshot, with the change in record count from the previous snapshot."""
    counts_df = raw_df.groupBy("snapshot_at").agg(
        F.count("*").alias("records"),
        F.count_distinct(values.trim_to_null("fips_code")).alias("counties"),
    )
    record_change = F.col("records") - F.lag("records").over(_snapshot_window())
    return counts_df.select(
        "snapshot_at",
        calendar.format_snapshot_timestamp("snapshot_at").alias("snapshot"),
        "records",
        "counties",
        record_change.alias("record_change"),
    )


def build_revision_history(raw_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each county-week's admission count, with version numbers and validity periods."""
    key_window = _snapshot_window(*RECORD_KEY)
    numbered_df = _get_published_counts(raw_df).withColumns(
        {
            "position": F.row_number().over(key_window),
            "before": F.lag("admissions").over(key_window),
            "total": F.count("*").over(
                key_window.rowsBetween(
                    Window.unboundedPreceding, Window.unboundedFollowing
                )
            ),
        }
    )
    version_starts_df = numbered_df.filter(
        "position = 1 OR admissions IS DISTINCT FROM before"
    )
    next_start = F.coalesce(F.lead("position").over(key_window), F.col("total") + 1)
    return version_starts_df.select(
        *RECORD_KEY,
        F.row_number().over(key_window).alias("version"),
        "admissions",
        F.col("snapshot_at").alias("valid_from"),
        F.lead("snapshot_at").over(key_window).alias("valid_to"),
        (next_start - F.col("position")).alias("snapshots"),
    )


def diff_snapshots(raw_df: DataFrame) -> DataFrame:
    """Count the county-weeks added, removed, changed and unchanged in each snapshot relative to the previous one.

    To avoid a self-join, each county-week is compared with its own previous occurrence. It counts
    as shared only if that occurrence is in the immediately preceding snapshot.
    """
    versions_df = (
        _add_fingerprint(raw_df)
        .groupBy(*RECORD_KEY, "snapshot_at")
        .agg(_last_in_snapshot("high"), _last_in_snapshot("low"))
    )
    key_window = _snapshot_window(*RECORD_KEY)
    digest = F.struct("high", "low")
    compared_df = versions_df.select(
        "snapshot_at",
        F.lag("snapshot_at").over(key_window).alias("seen_at"),
        (F.lag(digest).over(key_window) == digest).alias("same"),
    )
    snapshots_df = (
        compared_df.groupBy("snapshot_at", "seen_at")
        .agg(F.count("*").alias("pairs"), F.count_if("same").alias("unchanged"))
        .groupBy("snapshot_at")
        .agg(
            F.sum("pairs").alias("pairs"),
            F.max(F.struct("seen_at", "pairs", "unchanged")).alias("nearest"),
        )
        .withColumns(
            {
                "previous_at": F.lag("snapshot_at").over(_snapshot_window()),
                "previous_pairs": F.lag("pairs", default=0).over(_snapshot_window()),
            }
        )
    )
    overlap_df = snapshots_df.withColumns(
        {
            "shared": F.expr("IF(nearest.seen_at = previous_at, nearest.pairs, 0)"),
            "unchanged": F.expr(
                "IF(nearest.seen_at = previous_at, nearest.unchanged, 0)"
            ),
        }
    )
    return overlap_df.selectExpr(
        "snapshot_at",
        "previous_at",
        "pairs - shared AS added",
        "previous_pairs - shared AS removed",
        "shared - unchanged AS changed",
        "unchanged",
    )


def audit_duplicates(raw_df: DataFrame) -> DataFrame:
    """Count the copies, snapshots, variants and conflicts of each duplicated county-week.

    A variant is a distinct version of the record's raw text. A conflict is a snapshot with multiple variants.
    """
    snapshot_keys = [*RECORD_KEY, "snapshot_at"]
    variant_keys = [*RECORD_KEY, "high", "low"]
    grouping_sets = _add_fingerprint(raw_df).groupingSets(
        [snapshot_keys, variant_keys], *RECORD_KEY, "snapshot_at", "high", "low"
    )
    group_stats_df = grouping_sets.agg(
        F.expr("grouping(snapshot_at) = 0 AS is_snapshot"),
        F.expr("count(*) AS copies"),
        F.expr("min(high) <> max(high) OR min(low) <> max(low) AS is_mixed"),
    )
    audit_df = group_stats_df.groupBy(*RECORD_KEY).agg(
        F.expr("sum(copies) FILTER (WHERE is_snapshot) AS copies"),
        F.expr("count_if(is_snapshot) AS snapshots"),
        F.expr("count_if(NOT is_snapshot) AS variants"),
        F.expr("count_if(is_snapshot AND is_mixed) AS conflicts"),
    )
    return audit_df.filter("copies > 1")


def compute_totals_as_of(raw_df: DataFrame) -> DataFrame:
    """Compute each week's point-in-time totals as of every snapshot.

    To avoid replaying all records for every snapshot, each occurrence contributes only its delta.
    Deltas are summed per week and snapshot, accumulated into running totals, and then forward-filled
    across the snapshots that do not contain that week.
    """
    key_window = _snapshot_window(*RECORD_KEY)
    lagged_df = _get_published_counts(raw_df).withColumns(
        {
            "is_new": F.row_number().over(key_window) == 1,
            "before": F.lag("admissions").over(key_window),
        }
    )
    deltas_df = scratch.checkpoint(
        lagged_df.groupBy("week", "snapshot_at").agg(
            F.count_if("is_new").alias("counties"),
            F.expr("count(admissions) - count(before) AS reporting"),
            F.expr(
                "coalesce(sum(admissions), 0) - coalesce(sum(before), 0) AS admissions"
            ),
        )
    )
    fetches_df = (
        deltas_df.select("snapshot_at")
        .distinct()
        .withColumn("fetch", F.row_number().over(_snapshot_window()))
    )
    fetches_df = fetches_df.withColumn(
        "last_fetch", F.count("*").over(Window.partitionBy()).cast("int")
    )
    week_window = _snapshot_window("week")
    end_fetch = F.coalesce(F.lead("fetch").over(week_window) - 1, F.col("last_fetch"))
    running_totals_df = deltas_df.join(fetches_df, "snapshot_at").select(
        "week",
        F.sequence("fetch", end_fetch).alias("fetches"),
        *(
            F.sum(name).over(week_window).alias(name)
            for name in ("counties", "reporting", "admissions")
        ),
    )
    as_of_df = fetches_df.select("fetch", F.col("snapshot_at").alias("as_of"))
    return (
        running_totals_df.withColumn("fetch", F.explode("fetches"))
        .join(as_of_df, "fetch")
        .selectExpr(
            "as_of",
            "week",
            "counties",
            "reporting",
            "IF(reporting > 0, admissions, NULL) AS admissions",
        )
    )


def compute_reporting_delays(raw_df: DataFrame) -> DataFrame:
    """Summarize, per state, the delay in days from a week's end to the first snapshot containing its record.

    The percentiles are exact. They are computed from a histogram of delays to avoid sorting each state's rows.
    """
    delay_days = F.datediff(F.to_date("snapshot_at"), "week")
    histogram_df = (
        get_earliest_records(with_record_key(raw_df))
        .groupBy(values.trimmed("state").alias("state"), delay_days.alias("days"))
        .count()
    )
    state_window = Window.partitionBy("state")
    cumulative_df = histogram_df.withColumns(
        {
            "reached": F.sum("count").over(state_window.orderBy("days")),
            "n": F.sum("count").over(state_window),
        }
    )
    return cumulative_df.groupBy("state").agg(
        F.expr("sum(count) AS county_weeks"),
        F.expr("sum(days * count) / sum(count) AS mean_days"),
        F.expr("min(days) FILTER (WHERE reached * 2 >= n) AS median_days"),
        F.expr("min(days) FILTER (WHERE reached * 100 >= n * 95) AS p95_days"),
        F.expr("max(days) AS max_days"),
    )


def find_missing_weeks(raw_df: DataFrame) -> DataFrame:
    """Find the ranges of missing Saturdays between each county's first and last report."""
    reported_df = (
        with_record_key(raw_df)
        .filter(calendar.is_saturday("week"))
        .select(*RECORD_KEY)
        .distinct()
    )
    lagged_df = reported_df.withColumn(
        "before", F.lag("week").over(Window.partitionBy("fips_code").orderBy("week"))
    )
    return lagged_df.filter("datediff(week, before) > 7").selectExpr(
        "fips_code",
        "date_add(before, 7) AS first_missing",
        "date_sub(week, 7) AS last_missing",
        "CAST(datediff(week, before) DIV 7 - 1 AS INT) AS weeks",
    )


def compute_state_freshness(raw_df: DataFrame) -> DataFrame:
    """Compute how far each state lags behind the feed's latest week, and how many of its counties are up to date."""
    valid_df = (
        with_record_key(raw_df)
        .withColumn("state", values.trimmed("state"))
        .filter("state <> ''")
    )
    county_latest_df = valid_df.groupBy("state", "fips_code").agg(
        F.max("week").alias("week"), F.max("snapshot_at").alias("snapshot_at")
    )
    latest_week_counts_df = scratch.checkpoint(
        county_latest_df.groupBy("state", "week").agg(
            F.count("*").alias("counties"), F.max("snapshot_at").alias("snapshot_at")
        )
    )
    max_week = latest_week_counts_df.agg(F.max("week")).scalar()
    staleness_df = latest_week_counts_df.withColumn(
        "days_behind", F.datediff(max_week, "week")
    )
    return staleness_df.groupBy("state").agg(
        F.max("week").alias("latest_week"),
        F.min("days_behind").alias("days_behind"),
        F.max("snapshot_at").alias("last_snapshot"),
        F.sum("counties").alias("counties"),
        F.expr("sum(IF(days_behind = 0, counties, 0)) AS current_counties"),
    )


def find_withdrawn_alerts(raw_df: DataFrame) -> DataFrame:
    """Replay the snapshots in order and return one row for each time a revision withdrew an alert.

    An alert is active while a week's level is high and the previous week's is low or medium, so each
    published level affects both its own week and the next. Returns when the alert was raised and
    withdrawn, both levels after the withdrawal, and whether it is active in the end (`stands_again`).
    """
    levels_df = with_record_key(raw_df).withColumn("level", values.trimmed(LEVEL))
    published_df = levels_df.groupBy(*RECORD_KEY, "snapshot_at").agg(
        _last_in_snapshot("level")
    )
    # Wrap the level in a struct to distinguish a revision to null from no update.
    updates_df = published_df.selectExpr(
        "fips_code",
        "snapshot_at",
        "stack(2, week, struct(level), NULL, date_add(week, 7), NULL, struct(level)) AS (week, own, before)",
    )
    updates_df = updates_df.groupBy(*RECORD_KEY, "snapshot_at").agg(
        F.max("own").alias("own"), F.max("before").alias("before")
    )
    key_window = _snapshot_window(*RECORD_KEY)
    alert_status_df = updates_df.withColumns(
        {
            "level": F.last("own", ignorenulls=True).over(key_window)["level"],
            "previous_level": F.last("before", ignorenulls=True).over(key_window)[
                "level"
            ],
        }
    ).withColumn(
        "stands",
        F.expr(
            "coalesce(level = 'High' AND previous_level IN ('Low', 'Medium'), false)"
        ),
    )
    transitions_df = alert_status_df.withColumn(
        "stood", F.lag("stands", 1, False).over(key_window)
    ).filter("stands <> stood")
    transitions_df = transitions_df.withColumns(
        {
            "raised_at": F.lag("snapshot_at").over(key_window),
            "stands_again": F.max_by("stands", "snapshot_at").over(
                Window.partitionBy(*RECORD_KEY)
            ),
        }
    )
    return transitions_df.filter("NOT stands").select(
        *RECORD_KEY,
        "raised_at",
        F.col("snapshot_at").alias("withdrawn_at"),
        "level",
        "previous_level",
        "stands_again",
    )
