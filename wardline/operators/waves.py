"""Detect waves in each county's weekly admissions.

Each series is smoothed with a rolling median, which removes isolated outliers, and then a rolling
mean. It is then scanned chronologically for turning points. A turning point is confirmed only after
a significant reversal, so noise in small counts neither creates a wave nor splits one.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.functions import calendar
from wardline.operators.trends import select_admission_series, days, sorted_array_median


@dataclass(frozen=True)
class WaveRules:
    """Thresholds for wave detection.

    A peak must be at least `ratio` times its troughs and `root_gap` above them on the square-root scale,
    which stabilizes count variance across small and large counties. A wave lasts while the series
    exceeds the trough by more than the fraction `foot` of the trough-to-peak height.
    """

    ratio: float = 1.5
    root_gap: float = 1.0
    foot: float = 0.2


def smooth_series(current_df: DataFrame) -> DataFrame:
    """Return the non-negative Saturday counts with their smoothed value in `level`."""
    counts_df = select_admission_series(current_df).filter(
        calendar.is_saturday("week") & (F.col("admissions") >= 0)
    )
    windowed_df = counts_df.withColumn(
        "near", F.sort_array(F.collect_list("admissions").over(days(-14, 14)))
    )
    return windowed_df.withColumn(
        "level", F.avg(sorted_array_median("near")).over(days(-7, 7))
    ).drop("near")


def _exceeds_thresholds(high: Column, low: Column, rules: WaveRules) -> Column:
    return (high >= rules.ratio * low) & (F.sqrt(high) - F.sqrt(low) >= rules.root_gap)


def _find_turning_points(points: Column, rules: WaveRules) -> Column:
    """Return alternating troughs and peaks, starting with a trough. The last point is unconfirmed."""

    def update_turning_points(acc: Column, point: Column) -> Column:
        is_rising = F.size(acc) % 2 == 0
        level = point["level"]
        extremum = F.element_at(acc, -1)["level"]
        is_new_extremum = F.when(is_rising, level > extremum).otherwise(
            level <= extremum
        )
        has_fallen = _exceeds_thresholds(extremum, level, rules)
        has_risen = _exceeds_thresholds(level, extremum, rules)
        has_reversed = F.when(is_rising, has_fallen).otherwise(has_risen)
        return (
            F.when(
                is_new_extremum, F.array_append(F.slice(acc, 1, F.size(acc) - 1), point)
            )
            .when(has_reversed, F.array_append(acc, point))
            .otherwise(acc)
        )

    return F.aggregate(
        points, F.array_append(F.slice(points, 1, 0), points[0]), update_turning_points
    )


def find_waves(current_df: DataFrame, rules: WaveRules = WaveRules()) -> DataFrame:
    """Return one row per county and wave, numbered from 1, with its onset, peak, end and admissions.

    `end_week` is null if the wave has not declined significantly yet, and `onset_week` is null if it was
    already in progress when the county began reporting. A county's waves never overlap.
    """
    point = F.struct("week", "admissions", "level")
    series_df = (
        smooth_series(current_df)
        .groupBy("fips_code")
        .agg(F.sort_array(F.collect_list(point)).alias("points"))
    )
    turning_points_df = series_df.withColumn(
        "turns", _find_turning_points(F.col("points"), rules)
    )
    # A series that declines significantly before its first trough starts mid-wave; that wave gets a null trough.
    leading_points_sql = "filter(points, p -> p.week < turns[0].week)"
    initial_peak = F.expr(
        f"get(array_sort({leading_points_sql}, (a, b) -> CAST(sign(b.level - a.level) AS INT)), 0)"
    )
    starts_mid_wave = F.coalesce(
        _exceeds_thresholds(initial_peak["level"], F.expr("turns[0].level"), rules),
        F.lit(False),
    )
    with_initial_peak = F.concat(F.array(F.lit(None), initial_peak), "turns")
    turning_points_df = turning_points_df.withColumn(
        "turns", F.when(starts_mid_wave, with_initial_peak).otherwise(F.col("turns"))
    )
    peak_index = F.expr(
        "explode(IF(size(turns) > 1, sequence(1, size(turns) - 1, 2), NULL))"
    )
    peaks_df = turning_points_df.withColumn("turn", peak_index).withColumn(
        "peak", F.expr("turns[turn]")
    )

    def build_baseline_weeks_sql(comparison_op: str, trough_sql: str) -> str:
        threshold_sql = (
            f"{trough_sql}.level + {rules.foot}D * (peak.level - {trough_sql}.level)"
        )
        return f"filter(points, p -> p.week {comparison_op} peak.week AND p.level <= {threshold_sql}).week"

    bounds_df = peaks_df.withColumns(
        {
            "quiet_before": F.expr(
                f"array_max({build_baseline_weeks_sql('<', 'turns[turn - 1]')})"
            ),
            "quiet_after": F.expr(
                f"array_min({build_baseline_weeks_sql('>', 'get(turns, turn + 1)')})"
            ),
        }
    )
    wave_points = F.expr(
        "filter(points, p -> (p.week <= quiet_before OR p.week >= quiet_after) IS NOT TRUE)"
    )
    return bounds_df.withColumn("inside", wave_points).selectExpr(
        "fips_code",
        "CAST((turn + 1) DIV 2 AS INT) AS wave",
        "IF(quiet_before IS NULL, NULL, array_min(inside.week)) AS onset_week",
        "peak.week AS peak_week",
        "IF(quiet_after IS NULL, NULL, array_max(inside.week)) AS end_week",
        "peak.level AS peak_level",
        "CAST(size(inside) AS BIGINT) AS weeks",
        "aggregate(inside.admissions, 0L, (total, count) -> total + count) AS admissions",
    )
