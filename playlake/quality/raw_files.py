"""Validation of raw JSON files before ingestion."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from playlake.functions.geo import has_valid_coordinates
from playlake.functions.text import all_non_empty, matches_glob
from playlake.operators.joins import lookup_join
from playlake.plans.star import UNKNOWN_YEAR, release_year
from playlake.schemas import (
    BIGINT,
    CATALOG_RECORD,
    LOG_EVENT,
    LOG_RECORD,
    STRING,
    fields,
)
from playlake.scratch import materialize
from playlake.session import run_concurrently
from playlake.sources.json_text import (
    MALFORMED,
    WRONG_TYPE,
    entry_kinds,
    is_readable,
    parse_records,
)
from playlake.sources.layouts import clustered
from playlake.sources.parquet import Table, TableSpec
from playlake.sources.raw import CATALOG_GLOB, LogLayout

_LINE = fields(file_path=STRING, line_no=BIGINT, verdict=STRING)

TYPED_LOG = TableSpec("typed_log", fields(*_LINE, *LOG_EVENT))
CLEAN_CATALOG = TableSpec("clean_catalog", fields(*CATALOG_RECORD, file_path=STRING))
# Each task finds only a few invalid rows, so cluster them before writing to avoid small files.
LOG_QUARANTINE = TableSpec(
    "log_quarantine", fields(*_LINE, body=STRING), layout=clustered("verdict")
)
CATALOG_QUARANTINE = TableSpec(
    "catalog_quarantine",
    fields(file_path=STRING, rules=ArrayType(STRING), body=STRING),
    layout=clustered("rules"),
)


def file_inventory(song_files: DataFrame, log_lines: DataFrame) -> DataFrame:
    """Count files, records and bytes per layout; `ignored` files are those that no load reads."""

    def summarize_files(raw_df: DataFrame, source: str, layout: Column) -> DataFrame:
        file_stats = raw_df.groupBy("file_path").agg(
            F.count("*").alias("records"),
            F.sum(F.octet_length("body")).alias("body_bytes"),
        )
        return file_stats.withColumns(
            {"source": F.lit(source), "layout": layout.otherwise("ignored")}
        )

    catalog_layout = F.when(matches_glob("file_path", CATALOG_GLOB), "nested")
    log_layout = F.when(matches_glob("file_path", LogLayout.NESTED.value), "nested")
    log_layout = log_layout.when(
        matches_glob("file_path", LogLayout.FLAT.value), "flat"
    )
    return (
        summarize_files(song_files, "catalog", catalog_layout)
        .union(summarize_files(log_lines, "log", log_layout))
        .groupBy("source", "layout")
        .agg(
            F.count("*").alias("files"),
            F.sum("records").alias("records"),
            F.sum("body_bytes").alias("body_bytes"),
        )
    )


def detect_schema_drift(raw_df: DataFrame, schema: StructType) -> DataFrame:
    """Infer the type of every top-level key from all JSON objects, and compare with `schema`.

    Integers mixed with other numbers give `double`. Any other mix, or only nulls, gives `string`.
    """
    observed_types = F.col("kinds")
    inferred_type = (
        F.when(F.size(observed_types) == 1, observed_types[0])
        .when(F.array_sort(observed_types) == F.lit(["bigint", "double"]), "double")
        .otherwise("string")
    )
    declared_types = F.map_from_arrays(
        F.lit(schema.names), F.lit([field.dataType.simpleString() for field in schema])
    )
    return (
        entry_kinds(raw_df)
        .distinct()
        .groupBy("key")
        .agg(F.collect_set("kind").alias("kinds"))
        .select(
            F.col("key").alias("field"),
            inferred_type.alias("inferred_type"),
            F.try_element_at(declared_types, "key").alias("declared_type"),
        )
        .withColumn(
            "drifted", ~F.col("inferred_type").eqNullSafe(F.col("declared_type"))
        )
    )


def split_log_lines(log_lines: DataFrame, output_dir: str) -> DataFrame:
    """Write the typed log and quarantine invalid lines; return all parsed lines with a `verdict`.

    A line with a type mismatch goes to both tables, since its other fields are still usable.
    """
    spark = log_lines.sparkSession
    is_invalid = F.col("verdict").isin(MALFORMED, WRONG_TYPE)
    parsed = parse_records(log_lines, LOG_RECORD)
    parsed = materialize(parsed.withColumn("body", F.when(is_invalid, F.col("body"))))
    run_concurrently(
        spark,
        lambda: Table(spark, output_dir, TYPED_LOG).overwrite(
            parsed.filter(is_readable())
        ),
        lambda: Table(spark, output_dir, LOG_QUARANTINE).overwrite(
            parsed.filter(is_invalid)
        ),
    )
    return parsed.select(*TYPED_LOG.schema.names)


def validate_catalog_files(song_files: DataFrame, output_dir: str) -> DataFrame:
    """Write valid records and quarantine invalid files; return one row per rule violation."""
    spark = song_files.sparkSession
    parsed = materialize(parse_records(song_files, CATALOG_RECORD))
    duplicate_ids = (
        parsed.filter(all_non_empty("song_id"))
        .groupBy("song_id")
        .agg(F.min("file_path").alias("first_path"), F.count("*").alias("files"))
        .filter(F.col("files") > 1)
    )
    validated = lookup_join(parsed, materialize(duplicate_ids), ["song_id"], "left")
    validated = validated.withColumn("rules", _catalog_rule_violations())
    quarantine = Table(spark, output_dir, CATALOG_QUARANTINE)
    run_concurrently(
        spark,
        lambda: Table(spark, output_dir, CLEAN_CATALOG).overwrite(
            validated.filter(F.size("rules") == 0)
        ),
        lambda: quarantine.overwrite(validated.filter(F.size("rules") > 0)),
    )
    return quarantine.read().select("file_path", F.explode("rules").alias("rule"))


def _catalog_rule_violations() -> Column:
    year, duration = F.col("year"), F.col("duration")
    latitude = F.col("artist_latitude")
    longitude = F.col("artist_longitude")
    has_partial_coordinates = latitude.isNull() != longitude.isNull()
    rules = {
        WRONG_TYPE: F.col("verdict") == WRONG_TYPE,
        "missing_id": ~all_non_empty("song_id", "artist_id"),
        "missing_title": ~all_non_empty("title"),
        "bad_duration": duration.isNull() | (duration <= 0),
        "bad_year": ~year.eqNullSafe(UNKNOWN_YEAR) & release_year().isNull(),
        "bad_coordinates": has_partial_coordinates
        | ~has_valid_coordinates(latitude, longitude),
        "repeated_song_id": F.col("first_path") < F.col("file_path"),
    }
    violations = F.array_compact(
        F.array(*(F.when(condition, rule) for rule, condition in rules.items()))
    )
    return F.when(is_readable(), violations).otherwise(F.lit([MALFORMED]))
