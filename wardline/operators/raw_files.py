"""Operations on raw files, represented as rows of (file_name, modified_at, content).

`sources.folders` reads a directory into that schema. Each file is parsed by the task that reads it,
so its content is never shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.functions import calendar, documents, values
from wardline.operators.ranking import with_position
from wardline.operators.records import RECORD_KEY, parse_week
from wardline.schema import FIELDS
from wardline.sources import scratch

RECORDS_PER_FILE = 1000


def is_json() -> Column:
    """Return a predicate matching JSON data files. Other files, such as partial uploads, are never read."""
    return F.col("file_name").endswith(".json")


def explode_records(files_df: DataFrame, records_expr: Column) -> DataFrame:
    """Explode the array parsed by `records_expr` into one row per `record`, with the file columns and a `corrupt` flag.

    A corrupt file yields one row with a null record; an empty array or a blank file yields no rows.
    `content` is kept only for corrupt files, to avoid duplicating it for every record.
    """
    parsed_df = files_df.filter(is_json()).withColumn("records", records_expr)
    flagged_df = parsed_df.withColumn(
        "corrupt", documents.is_corrupt("content", "records")
    )
    pruned_df = flagged_df.withColumn(
        "content", F.when(F.col("corrupt"), F.col("content"))
    )
    exploded_df = pruned_df.select(
        *files_df.columns, "corrupt", F.explode_outer("records").alias("record")
    )
    return exploded_df.filter("corrupt OR record IS NOT NULL")


def read_records(files_df: DataFrame, fields: Sequence[str] = FIELDS) -> DataFrame:
    """Parse the raw zone into one DataFrame: file_name, snapshot_at, corrupt, and the feed's `fields` as strings.

    Spark cannot push column pruning into the parser, so pass fewer `fields` to save time. The same rows are returned.
    """
    timestamped_df = files_df.withColumn(
        "snapshot_at", calendar.snapshot_time("file_name")
    )
    exploded_df = explode_records(timestamped_df, documents.records("content", fields))
    return exploded_df.select("file_name", "snapshot_at", "corrupt", "record.*")


def list_with_sizes(files_df: DataFrame) -> DataFrame:
    """Build a file listing (file_name, size_bytes, modified_at), deriving sizes from the loaded content."""
    return files_df.select(
        "file_name",
        F.octet_length("content").cast("long").alias("size_bytes"),
        "modified_at",
    )


def build_inventory(listing_df: DataFrame) -> DataFrame:
    """Add a JSON flag, the snapshot timestamp and the arrival delay to each file in a listing."""
    snapshot_at = calendar.snapshot_time("file_name")
    inventory_df = listing_df.select(
        "file_name",
        "size_bytes",
        "modified_at",
        is_json().alias("is_json"),
        snapshot_at.alias("snapshot_at"),
    )
    return inventory_df.withColumn(
        "delay_seconds", F.unix_seconds("modified_at") - F.unix_seconds("snapshot_at")
    )


def count_files(listing_df: DataFrame) -> DataFrame:
    """Summarize a listing in one row: file and snapshot counts, snapshot time range and total size."""
    return build_inventory(listing_df).agg(
        F.count("*").alias("files"),
        F.count_if("is_json").alias("json_files"),
        F.count_distinct("snapshot_at").alias("snapshots"),
        F.min("snapshot_at").alias("first_snapshot"),
        F.max("snapshot_at").alias("last_snapshot"),
        F.coalesce(F.sum("size_bytes"), F.lit(0)).alias("total_bytes"),
    )


def validate_files(
    files_df: DataFrame, required_fields: Sequence[str] = FIELDS
) -> DataFrame:
    """Return each JSON file's `records` and `incomplete` counts, and whether it is valid (`sound`) or `corrupt`.

    Both flags are false for a blank file.
    """
    parsed_df = files_df.filter(is_json()).withColumn(
        "complete", documents.completeness_flags("content", required_fields)
    )
    return parsed_df.select(
        "file_name",
        F.expr("CAST(coalesce(array_size(complete), 0) AS BIGINT) AS records"),
        F.isnotnull("complete").alias("sound"),
        documents.is_corrupt("content", "complete").alias("corrupt"),
        F.expr(
            "CAST(coalesce(array_size(array_remove(complete, true)), 0) AS BIGINT) AS incomplete"
        ),
    )


def salvage(files_df: DataFrame) -> DataFrame:
    """Recover the complete records from files truncated mid-array, which a normal read would lose entirely."""
    is_truncated = is_json() & documents.is_truncated_array("content")
    repaired_df = files_df.filter(is_truncated).select(
        "file_name", documents.repair_truncated_array("content").alias("repaired")
    )
    exploded_df = repaired_df.select(
        "file_name", F.posexplode(documents.records("repaired"))
    )
    return exploded_df.selectExpr("file_name", "pos + 1 AS ordinal", "col.*")


def find_duplicate_files(files_df: DataFrame) -> DataFrame:
    """Find JSON files that duplicate an earlier file's content, with the `original` file name and `records` count.

    File digests are shuffled instead of content. Files without records are excluded, as they add no rows.
    """
    digests_df = files_df.filter(is_json()).select(
        "file_name",
        "modified_at",
        F.sha2("content", 256).alias("digest"),
        documents.record_count("content").alias("records"),
    )
    non_empty_df = scratch.materialize(digests_df, "digests").filter("records > 0")
    originals_df = non_empty_df.groupBy("digest").agg(
        F.min_by("file_name", F.struct("modified_at", "file_name")).alias("original")
    )
    joined_df = non_empty_df.join(
        scratch.materialize(originals_df, "originals"), "digest"
    )
    return joined_df.filter("file_name <> original").select(
        "file_name", "original", "records"
    )


def count_live_records(files_df: DataFrame) -> DataFrame:
    """Count `records` and `live_records` for each valid, timestamped file, keeping all file columns except `content`.

    A record is superseded once a valid file with a later timestamp has the same county-week, regardless of values.
    All others are live, including those without a key. Rows that differ only in `content` are parts of one file.
    """
    file_cols = files_df.drop("content").columns
    timestamped_df = files_df.withColumn(
        "snapshot_at", calendar.snapshot_time("file_name")
    ).filter("snapshot_at IS NOT NULL")
    parsed_df = timestamped_df.withColumn(
        "parsed", documents.records("content", ("fips_code", "week_end_date"))
    )
    flagged_df = parsed_df.withColumn("sound", F.isnotnull("parsed"))
    exploded_df = flagged_df.select(
        *file_cols, "snapshot_at", "sound", F.explode_outer("parsed").alias("record")
    )
    flattened_df = exploded_df.selectExpr(
        *file_cols,
        "snapshot_at",
        "sound",
        "record IS NOT NULL AS is_record",
        "record.*",
    )
    keyed_df = flattened_df.withColumns(
        {
            "fips_code": values.trim_to_null("fips_code"),
            "week": parse_week(flattened_df),
        }
    )
    keys_df = scratch.materialize(keyed_df.drop("week_end_date"), "keys").filter(
        "sound"
    )

    latest_snapshots_df = (
        keys_df.dropna(subset=RECORD_KEY)
        .groupBy(*RECORD_KEY)
        .agg(F.max("snapshot_at").alias("newest"))
    )
    joined_df = keys_df.join(
        scratch.materialize(latest_snapshots_df, "newest"), list(RECORD_KEY), "left"
    )
    return joined_df.groupBy(*file_cols).agg(
        F.count_if("is_record").alias("records"),
        F.expr(
            "count_if(is_record AND coalesce(snapshot_at = newest, true)) AS live_records"
        ),
    )


def deduplicate_records(files_df: DataFrame) -> DataFrame:
    """Return the distinct records, each with its occurrence count (`copies`) and its first and last snapshot."""
    return (
        read_records(files_df)
        .filter("NOT corrupt")
        .groupBy(*FIELDS)
        .agg(
            F.count("*").alias("copies"),
            F.min("snapshot_at").alias("first_seen"),
            F.max("snapshot_at").alias("last_seen"),
        )
    )


def encode_snapshots(
    raw_df: DataFrame, records_per_file: int = RECORDS_PER_FILE
) -> DataFrame:
    """Serialize snapshot records as JSON arrays with timestamped file names, one row per output file.

    Each snapshot is paginated in `record_id` order. Only one page is collected in memory at a time,
    so a snapshot can be of any size.
    """
    timestamped_df = raw_df.withColumn(
        "snapshot_at", F.date_trunc("second", "snapshot_at")
    )
    paginated_df = with_position(
        timestamped_df, "snapshot_at", "record_id", "position"
    ).withColumn("page", F.expr(f"position DIV {records_per_file} + 1"))
    # Repartition before serializing to reduce shuffle size: JSON repeats every field name in every record.
    encoded_df = paginated_df.repartition("snapshot_at", "page").withColumn(
        "json", F.to_json(F.struct(*FIELDS))
    )
    pages_df = encoded_df.groupBy("snapshot_at", "page").agg(
        F.count("*").alias("records"),
        F.min("record_id").alias("first_record_id"),
        F.max("record_id").alias("last_record_id"),
        F.expr(
            "concat('[', listagg(json, ',') WITHIN GROUP (ORDER BY record_id), ']') AS content"
        ),
    )
    file_name = calendar.snapshot_file_name(
        F.format_string("feed_%d", "page"), "snapshot_at"
    )
    return pages_df.select(
        file_name.alias("file_name"),
        "records",
        "first_record_id",
        "last_record_id",
        "content",
    )
