"""Model the feed as a star schema: a weekly fact table and an SCD Type 2 county dimension."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardline.operators import records
from wardline.schema import ADMISSIONS, FIELDS
from wardline.session import small_tasks
from wardline.sources import catalog, scratch

DIMENSION_ATTRIBUTES = ("state", "county", "county_population", "health_sa_number")
FACT_MEASURES = tuple(
    name for name in FIELDS if name not in (*DIMENSION_ATTRIBUTES, "fips_code")
)


def assign_county_versions(raw: DataFrame) -> DataFrame:
    """Return current records with a county `version` that increments whenever a dimension attribute changes.

    Missing attributes are forward-filled from earlier weeks. Each window partition has one row per week.
    """
    county_window = Window.partitionBy("fips_code").orderBy("week")
    current_df = records.current_records(raw).replace("", None, ["state", "county"])
    filled_df = current_df.withColumns(
        {
            name: F.last(name, ignorenulls=True).over(county_window)
            for name in DIMENSION_ATTRIBUTES
        }
    )
    attributes = F.struct(*DIMENSION_ATTRIBUTES)
    flagged_df = filled_df.withColumn(
        "changes", ~attributes.eqNullSafe(F.lag(attributes).over(county_window))
    )
    return flagged_df.withColumn(
        "version", F.count_if("changes").over(county_window).cast("int")
    )


def publish_star_schema(
    raw: DataFrame, fact_table: str, dimension_table: str
) -> DataFrame:
    """Overwrite the fact and dimension tables, and return the stored admissions joined to their county versions.

    A version is valid from its first week (inclusive) to the first week of the next version (exclusive).
    """
    with small_tasks(raw):
        versioned_df = scratch.materialize(assign_county_versions(raw), "versioned")
    valid_to = F.lead("week").over(Window.partitionBy("fips_code").orderBy("week"))
    dimension_df = versioned_df.filter("changes").select(
        "fips_code",
        "version",
        F.col("week").alias("valid_from"),
        valid_to.alias("valid_to"),
        *DIMENSION_ATTRIBUTES
    )
    fact_df = versioned_df.select(*records.RECORD_KEY, "version", *FACT_MEASURES)
    published_dimension_df, published_fact_df = catalog.publish_tables(
        {dimension_table: dimension_df, fact_table: fact_df}
    )
    return published_fact_df.join(
        published_dimension_df, ["fips_code", "version"]
    ).select(
        *records.RECORD_KEY,
        F.col(ADMISSIONS).alias("admissions"),
        "version",
        "valid_from",
        "valid_to",
        *DIMENSION_ATTRIBUTES
    )
