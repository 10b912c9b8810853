"""County reference data (names, FIPS codes and service areas) derived from raw snapshot records."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardline.functions import values
from wardline.operators.components import connected_components
from wardline.operators.records import with_record_key
from wardline.schema import AREA, POPULATION
from wardline.sources import scratch


def directory(raw: DataFrame) -> DataFrame:
    """Return one row per FIPS code with the latest non-null value of each attribute.

    `names` counts the code's distinct county names, and `namesakes` counts other codes with the same name.
    """
    attributes = {
        "state": values.trim_to_null("state"),
        "county": values.trim_to_null("county"),
        POPULATION: values.whole_number(POPULATION),
        AREA: values.whole_number(AREA),
    }
    # Attributes rarely change, so grouping by the raw strings first leaves only a few rows to parse.
    versions_df = (
        with_record_key(raw)
        .groupBy("fips_code", *attributes)
        .agg(
            F.min("week").alias("first_week"),
            F.max(F.struct("week", "snapshot_at", "record_id")).alias("last_seen"),
        )
        .withColumns(attributes)
    )
    counties_df = versions_df.groupBy("fips_code").agg(
        *(
            F.expr(f"max_by({name}, IF({name} IS NULL, NULL, last_seen)) AS {name}")
            for name in attributes
        ),
        F.min("first_week").alias("first_week"),
        F.max("last_seen.week").alias("last_week"),
        F.count_distinct("county").alias("names"),
    )
    counties_df = scratch.materialize(counties_df, "directory")
    duplicate_names_df = (
        counties_df.groupBy("county")
        .agg(F.expr("count(*) - 1 AS namesakes"))
        .filter("namesakes > 0")
    )
    joined_df = counties_df.join(
        scratch.materialize(duplicate_names_df, "namesakes"), "county", "left"
    )
    return joined_df.select(
        *counties_df.columns, F.coalesce("namesakes", F.lit(0)).alias("namesakes")
    )


def repair_codes(raw: DataFrame) -> DataFrame:
    """Impute missing FIPS codes by majority vote among records with the same state and county name.

    `donors` counts the matching records that have a code. The code stays null unless more than half of them agree.
    """
    county_keys = ["state", "county"]
    trimmed_df = raw.withColumns(
        {name: values.trim_to_null(name) for name in (*county_keys, "fips_code")}
    )
    code_counts_df = (
        trimmed_df.dropna(subset=[*county_keys, "fips_code"])
        .groupBy(*county_keys, "fips_code")
        .count()
    )
    majority_codes_df = code_counts_df.groupBy(*county_keys).agg(
        F.expr(
            "IF(max(count) * 2 > sum(count), max_by(fips_code, count), NULL) AS fips_code"
        ),
        F.sum("count").alias("donors"),
    )
    missing_code_df = trimmed_df.filter("fips_code IS NULL").select(
        "record_id", *county_keys
    )
    repaired_df = missing_code_df.join(
        scratch.materialize(majority_codes_df, "donors"), county_keys, "left"
    )
    return repaired_df.select(
        "record_id",
        *county_keys,
        "fips_code",
        F.coalesce("donors", F.lit(0)).alias("donors"),
    )


def find_truncated_codes(raw: DataFrame) -> DataFrame:
    """Find FIPS codes that lost their leading zeros and therefore look like separate counties.

    A numeric code is truncated if the same state and county name also appear with a code of the same
    numeric value and more leading zeros. `full_code` is the most frequent of those longer variants.
    """
    county_keys = ["state", "county"]
    trimmed_df = raw.select(
        *(values.trim_to_null(name).alias(name) for name in (*county_keys, "fips_code"))
    ).dropna()
    numeric_codes_df = trimmed_df.filter(F.col("fips_code").rlike(r"^[0-9]+\z"))
    variants_df = numeric_codes_df.groupBy(*county_keys, "fips_code").agg(
        F.count("*").alias("records")
    )
    # Each window partition holds the variants of one code for one county, so it has at most a few rows.
    variants_window = Window.partitionBy(
        *county_keys, F.ltrim("fips_code", F.lit("0"))
    ).orderBy(F.length("fips_code"))
    longer_variants_window = variants_window.rowsBetween(1, Window.unboundedFollowing)
    full_code = F.max(F.struct("records", "fips_code")).over(longer_variants_window)[
        "fips_code"
    ]
    return variants_df.select(
        *county_keys, "fips_code", full_code.alias("full_code"), "records"
    ).filter("full_code IS NOT NULL")


def linked_regions(raw: DataFrame) -> DataFrame:
    """Group counties into regions such that every service area change stays within one region.

    A region is a connected component of counties and areas, identified by its minimum FIPS code. Only a
    county that changed area connects two areas, so the graph has just one edge per change.
    """
    distinct_pairs_df = raw.select(
        values.trim_to_null("fips_code").alias("fips_code"), AREA
    ).distinct()
    county_areas_df = scratch.materialize(
        distinct_pairs_df.select(
            "fips_code", values.whole_number(AREA).alias("area")
        ).dropna(),
        "links",
    )
    min_areas_df = scratch.materialize(
        county_areas_df.groupBy("fips_code").agg(F.min("area").alias("home")), "homes"
    )
    edges_df = county_areas_df.join(min_areas_df, "fips_code").selectExpr(
        "home AS source", "area AS target"
    )
    components_df = connected_components(edges_df).withColumnRenamed("node", "area")

    # An isolated area forms its own component and is always some county's minimum area (`home`).
    areas_df = (
        county_areas_df.select("area").distinct().join(components_df, "area", "left")
    )
    areas_df = scratch.materialize(
        areas_df.selectExpr("area", "coalesce(component, area) AS component"), "areas"
    )
    county_components_df = min_areas_df.join(
        areas_df.withColumnRenamed("area", "home"), "home"
    ).select("fips_code", "component")
    regions_df = (
        county_components_df.unionByName(areas_df, allowMissingColumns=True)
        .groupBy("component")
        .agg(
            F.min("fips_code").alias("region"),
            F.count("fips_code").alias("counties"),
            F.count("area").alias("areas"),
        )
    )
    return county_components_df.join(
        scratch.materialize(regions_df, "regions"), "component"
    ).drop("component")
