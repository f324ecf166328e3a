"""Change detection between delivered rows and logged rows with the same id.

Each row is compared as a list of indexed fields: one per value column, plus one for the whole row.
Both matching strategies produce an ``unknown`` bitmask per delivered row, with a bit set for each
field that matches no logged row with that id.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptally.functions.bitsets import collect_bits
from shoptally.functions.text import exact_text
from shoptally.operators.corrections import VALUE_COLUMNS
from shoptally.operators.skew import LookupTable
from shoptally.schemas import EVENT_COLUMNS
from shoptally.sources.storage import materialize

_ROW_COUNT_FIELD_INDEX = len(VALUE_COLUMNS)
_MAX_DIRECT_JOIN_VERSIONS = 8


def classify_deliveries(event_log: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Classify delivered rows against the log as ``no_id``, ``new``, ``resent`` or ``corrected``.

    If an id has few logged versions, its delivered rows are joined directly to each version. That
    join would be quadratic for ids with many versions, so those are matched field by field.
    """
    delivered_ids = LookupTable(
        deliveries.where("id IS NOT NULL").select("id").distinct(), ["id"]
    )
    versions = materialize(
        delivered_ids.join(event_log, "left_semi").groupBy(*EVENT_COLUMNS).count()
    )
    version_counts = versions.groupBy("id").count()
    skewed_ids = LookupTable(
        version_counts.where(F.col("count") > _MAX_DIRECT_JOIN_VERSIONS).select("id"),
        ["id"],
    )
    if skewed_ids.is_empty:
        return _add_diff_status(_match_versions(deliveries, versions))
    regular_inputs, skewed_inputs = (
        [skewed_ids.join(df, join_type) for df in (deliveries, versions)]
        for join_type in ("left_anti", "left_semi")
    )
    return _add_diff_status(
        _match_versions(*regular_inputs).unionByName(
            _match_field_values(*skewed_inputs)
        )
    )


def _match_versions(deliveries: DataFrame, versions: DataFrame) -> DataFrame:
    logged_versions = versions.withColumnsRenamed(
        {name: f"logged_{name}" for name in VALUE_COLUMNS}
    )
    match_conditions = [f"{name} <=> logged_{name}" for name in VALUE_COLUMNS]
    match_conditions.append(" AND ".join(match_conditions))
    mismatch_mask = " | ".join(
        f"if({condition}, 0L, {1 << index}L)"
        for index, condition in enumerate(match_conditions)
    )
    return (
        LookupTable(logged_versions, ["id"])
        .join(deliveries, "left")
        .groupBy("arrival_id", "id")
        .agg(
            F.expr("coalesce(sum(count), 0) AS log_rows"),
            F.expr(f"bit_and({mismatch_mask}) AS unknown"),
        )
    )


def _match_field_values(deliveries: DataFrame, versions: DataFrame) -> DataFrame:
    """Join delivered field values to pre-aggregated log counts, so each has at most one match."""
    join_keys = ["id", "fact", "value"]
    logged_counts = (
        _explode_field_values(versions, "count")
        .groupBy(*join_keys)
        .agg(F.sum("count").alias("count"))
    )
    joined = LookupTable(logged_counts, join_keys).join(
        _explode_field_values(deliveries, "arrival_id"), "left"
    )
    return joined.groupBy("arrival_id", "id").agg(
        F.expr("max(count) AS log_rows"),
        collect_bits("if(count IS NULL, fact, NULL)").alias("unknown"),
    )


def _explode_field_values(events: DataFrame, passthrough_column: str) -> DataFrame:
    """Explode each row's fields as non-null strings, plus a final constant used to count rows."""
    normalized = events.withColumn(
        "price", F.expr("if(price = 0, 0D, price)")
    )  # Normalize -0.0 to 0.0.
    field_values = F.array(
        *map(exact_text, VALUE_COLUMNS), F.to_json(F.struct(*VALUE_COLUMNS)), F.lit("")
    )
    return normalized.select(
        passthrough_column, "id", F.posexplode(field_values).alias("fact", "value")
    )


def _add_diff_status(matched: DataFrame) -> DataFrame:
    changed_columns = ", ".join(
        f"if(getbit(unknown, {index}) = 1, '{name}', NULL)"
        for index, name in enumerate(VALUE_COLUMNS)
    )
    status_expr = f"""CASE WHEN id IS NULL THEN 'no_id' WHEN log_rows = 0 THEN 'new'
        WHEN getbit(unknown, {_ROW_COUNT_FIELD_INDEX}) = 1 THEN 'corrected' ELSE 'resent' END"""
    return matched.withColumn("status", F.expr(status_expr)).selectExpr(
        "arrival_id",
        "id",
        "log_rows",
        "status",
        f"if(status = 'corrected', concat_ws(',', {changed_columns}), NULL) AS changed_columns",
    )
