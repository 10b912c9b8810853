import math
import random
import statistics
from collections import defaultdict
from datetime import timedelta

import pytest

from tests.builders import raw, make_record, saturday
from tests.comparison import assert_same_rows, collect_rows
from wardline.operators import records, trends, waves
from wardline.schema import LEVEL
from wardline.sources import tables


def make_series_df(spark, counts, fips_code="a"):
    """Build current records from one count per week. Pass `...` to omit a week."""
    return records.current_records(
        raw(
            spark,
            [
                make_record(fips_code, week, count)
                for week, count in enumerate(counts)
                if count is not ...
            ],
        )
    )


def test_rolling_trend_does_not_substitute_older_week_for_missing_week(spark):
    trend_df = trends.add_rolling_trend(
        make_series_df(spark, [10, 15, ..., 5, None, 0, 4])
    ).drop("fips_code", "week")
    expected = [
        (10, None, None, 1, 10.0),
        (15, 10, 50.0, 2, 12.5),
        (5, None, None, 3, 10.0),
        (None, 5, None, 2, 10.0),
    ]
    assert_same_rows(
        trend_df, [*expected, (0, None, None, 2, 2.5), (4, 0, None, 3, 3.0)]
    )


def test_streak_ends_on_gap_or_level_change(spark):
    levels = {0: "High", 1: " High", 3: "High", 4: "HIGH", 5: "High"}
    current_df = records.current_records(
        raw(
            spark,
            [
                make_record("a", week, week or None, **{LEVEL: level})
                for week, level in levels.items()
            ],
        )
    )
    expected = [
        ("a", saturday(first), saturday(last), last - first + 1, total)
        for first, last, total in [(0, 1, 1), (3, 3, 3), (5, 5, 5)]
    ]
    assert_same_rows(trends.find_level_streaks(current_df), expected)


def test_spike_detection_uses_median_of_other_weeks(spark):
    assert collect_rows(
        trends.detect_spikes(make_series_df(spark, [1, 2, 18, 3, 4]))
    ) == [("a", saturday(2), 18, 2.5, 4)]
    assert (
        collect_rows(trends.detect_spikes(make_series_df(spark, [2, 2, 16, 2, 2])))
        == []
    )
    assert (
        collect_rows(trends.detect_spikes(make_series_df(spark, [1, None, 99, 3, 4])))
        == []
    )


def test_panel_forward_fills_without_backfilling(spark):
    panel_df = trends.forward_fill_panel(
        make_series_df(spark, [None, 3, ..., None, 8])
    ).drop("fips_code")
    expected = [
        (None, None, False),
        (3, saturday(1), False),
        (3, saturday(1), True),
        (3, saturday(1), True),
        (8, saturday(4), False),
    ]
    assert_same_rows(
        panel_df, [(saturday(week), *row) for week, row in enumerate(expected)]
    )


@pytest.mark.parametrize("alpha, length", [(0.3, 4500), (0.99, 400)])
def test_ema_matches_recursive_definition_across_blocks(spark, alpha, length):
    rng = random.Random(1)
    counts = [rng.choice([0, 0, 3, 250, 2**62]) for _ in range(length)]
    expected, ema = [], counts[0]
    for week, count in enumerate(counts):
        ema = alpha * count + (1 - alpha) * ema
        expected.append(("a", saturday(week), count, ema))
    assert_same_rows(
        trends.add_exponential_moving_average(make_series_df(spark, counts), alpha),
        expected,
    )


def gaussian_peak(week, centre, height):
    return height * math.exp(-(((week - centre) / 3) ** 2) / 2)


def test_detects_synthetic_waves_despite_noise_gaps_and_outliers(spark):
    rng = random.Random(3)
    means = [
        10
        + gaussian_peak(week, 15, 90)
        + gaussian_peak(week, 45, 40)
        + gaussian_peak(week, 70, 80)
        for week in range(70)
    ]
    counts = [round(rng.gauss(mean, math.sqrt(mean))) for mean in means]
    counts[30], counts[14], counts[47] = 10 * counts[30], ..., None
    detected_waves = (
        waves.find_waves(make_series_df(spark, counts)).orderBy("wave").collect()
    )
    assert [wave.wave for wave in detected_waves] == [1, 2, 3]
    for wave, centre in zip(detected_waves[:2], (15, 45)):
        assert abs(wave.peak_week - saturday(centre)) <= timedelta(weeks=2)
        assert saturday(centre - 9) <= wave.onset_week <= saturday(centre - 3)
        assert saturday(centre + 3) <= wave.end_week <= saturday(centre + 9)
    assert detected_waves[2].end_week is None


@pytest.mark.parametrize(
    "counts", [[5], [0] * 30, [100, 104, 97, 101, 110, 95] * 5, [0, 1, 0, 0, 2, 1] * 5]
)
def test_flat_and_noisy_series_have_no_wave(spark, counts):
    assert collect_rows(waves.find_waves(make_series_df(spark, counts))) == []


def test_decreasing_series_yields_wave_with_null_onset(spark):
    waves_df = waves.find_waves(make_series_df(spark, list(range(60, 0, -2))))
    assert collect_rows(waves_df.select("onset_week", "peak_week", "end_week")) == [
        (None, saturday(0), saturday(22))
    ]


def reference_waves(fips_code, counts):
    """Yield the expected waves for one county's {week: count}, using a pure-Python reference implementation."""

    def get_window_values(series, week, radius_days):
        return [
            value
            for other_week, value in series.items()
            if abs((other_week - week).days) <= radius_days
        ]

    def is_significantly_higher(high_week, low_week):
        return (
            smoothed[high_week] >= 1.5 * smoothed[low_week]
            and math.sqrt(smoothed[high_week]) - math.sqrt(smoothed[low_week]) >= 1
        )

    medians = {
        week: statistics.median(get_window_values(counts, week, 14)) for week in counts
    }
    smoothed = {
        week: statistics.fmean(get_window_values(medians, week, 7)) for week in counts
    }
    weeks = sorted(counts)
    extrema = weeks[:1]
    for week in weeks:
        is_rising = len(extrema) % 2 == 0
        if (smoothed[week] > smoothed[extrema[-1]]) == is_rising:
            extrema[-1] = week
        elif (
            is_significantly_higher(extrema[-1], week)
            if is_rising
            else is_significantly_higher(week, extrema[-1])
        ):
            extrema.append(week)
    initial_peak = max(
        (week for week in weeks if week < extrema[0]), key=smoothed.get, default=None
    )
    if initial_peak and is_significantly_higher(initial_peak, extrema[0]):
        extrema = [None, initial_peak, *extrema]
    for index in range(1, len(extrema), 2):
        peak, troughs = extrema[index], extrema[index - 1 : index + 2 : 2]
        thresholds = [
            trough and smoothed[trough] + 0.2 * (smoothed[peak] - smoothed[trough])
            for trough in troughs
        ]
        start = troughs[0] and max(
            week for week in weeks if week < peak and smoothed[week] <= thresholds[0]
        )
        stop = (
            min(
                week
                for week in weeks
                if week > peak and smoothed[week] <= thresholds[1]
            )
            if thresholds[1:]
            else None
        )
        wave_weeks = [
            week
            for week in weeks
            if (start is None or week > start) and (stop is None or week < stop)
        ]
        onset = start and wave_weeks[0]
        end = stop and wave_weeks[-1]
        yield fips_code, (index + 1) // 2, onset, peak, end, smoothed[peak], len(
            wave_weeks
        ), sum(map(counts.get, wave_weeks))


@pytest.mark.parametrize("data", ["medium", "awkward"])
def test_waves_match_reference_implementation(spark, data_dirs, data):
    current_df = records.current_records(tables.raw_admissions(spark, data_dirs[data]))
    counts_by_county = defaultdict(dict)
    for fips_code, week, count in collect_rows(
        trends.select_admission_series(current_df)
    ):
        if count is not None and count >= 0 and week.weekday() == 5:
            counts_by_county[fips_code][week] = count
    expected = [
        wave
        for fips_code, counts in counts_by_county.items()
        for wave in reference_waves(fips_code, counts)
    ]
    assert expected
    assert_same_rows(waves.find_waves(current_df), expected)
