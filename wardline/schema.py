"""Raw, cleaned and declared schemas for the feed's 22 fields."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Column names and types of the serving table, in table order.
DECLARED_TYPES: Mapping[str, DataType] = {
    "state": StringType(),
    "county": StringType(),
    "fips_code": StringType(),
    "county_population": LongType(),
    "health_sa_name": StringType(),
    "health_sa_number": LongType(),
    "health_sa_population": LongType(),
    "report_date": TimestampType(),
    "week_end_date": TimestampType(),
    "mmwr_report_week": LongType(),
    "mmwr_report_year": LongType(),
    "total_adm_all_covid_confirmed": LongType(),
    "total_adm_all_covid_confirmed_per_100k": DoubleType(),
    "total_adm_all_covid_confirmed_level": StringType(),
    "admissions_covid_confirmed": DoubleType(),
    "admissions_covid_confirmed_level": StringType(),
    "avg_percent_inpatient_beds": DoubleType(),
    "avg_percent_inpatient_beds_level": StringType(),
    "abs_chg_avg_percent_inpatient": DoubleType(),
    "avg_percent_staff_icu_beds": DoubleType(),
    "avg_percent_staff_icu_beds_level": StringType(),
    "abs_chg_avg_percent_staff": DoubleType(),
}
FIELDS = tuple(DECLARED_TYPES)

# Short aliases for the column names used most often in the analyses.
ADMISSIONS = "total_adm_all_covid_confirmed"
RATE = "total_adm_all_covid_confirmed_per_100k"
LEVEL = "total_adm_all_covid_confirmed_level"
TREND_LEVEL = "admissions_covid_confirmed_level"
BEDS = "avg_percent_inpatient_beds"
ICU = "avg_percent_staff_icu_beds"
POPULATION = "county_population"
AREA = "health_sa_number"


@dataclass(frozen=True)
class CleaningRules:
    """Columns to trim, cast to 32-bit floats and parse as timestamps during a refresh."""

    trim: tuple[str, ...] = ()
    to_float: tuple[str, ...] = ()
    to_timestamp: tuple[str, ...] = ()

    def type_of(self, name: str) -> DataType:
        """Return the data type of a raw string column after cleaning."""
        if name in self.to_float:
            return FloatType()
        return TimestampType() if name in self.to_timestamp else StringType()


def _fields_of_type(*types: DataType) -> tuple[str, ...]:
    return tuple(
        name for name, declared_type in DECLARED_TYPES.items() if declared_type in types
    )


# The service area number is an identifier, so cleaning leaves it unchanged.
FEED_RULES = CleaningRules(
    trim=_fields_of_type(StringType()),
    to_float=tuple(
        name for name in _fields_of_type(LongType(), DoubleType()) if name != AREA
    ),
    to_timestamp=_fields_of_type(TimestampType()),
)


def build_schema(types: Mapping[str, DataType]) -> StructType:
    """Build a schema of nullable columns, preserving the mapping's order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


RAW_SCHEMA = build_schema(dict.fromkeys(FIELDS, StringType()))
CLEANED_SCHEMA = build_schema({name: FEED_RULES.type_of(name) for name in FIELDS})
DECLARED_SCHEMA = build_schema(DECLARED_TYPES)

# Raw records with their position in the raw zone and their fetch timestamp.
SNAPSHOT_RECORD_SCHEMA = build_schema(
    {
        "record_id": LongType(),
        "snapshot_at": TimestampType(),
        **dict.fromkeys(FIELDS, StringType()),
    }
)

# The contents of a raw folder, one row per file.
FILE_SCHEMA = build_schema(
    {"file_name": StringType(), "modified_at": TimestampType(), "content": StringType()}
)

# The response log of a fetch, one row per request. A null status means no response was received.
RESPONSE_SCHEMA = build_schema(
    {
        "response_id": LongType(),
        "run_at": TimestampType(),
        "page": LongType(),
        "attempt": IntegerType(),
        "status": IntegerType(),
        "elapsed_ms": IntegerType(),
        "body": StringType(),
    }
)
