"""Audit JSON fields against the fixed schemas: missing, renamed, unexpected or mistyped fields."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.scratch import materialize
from starsift.sources.feed import validate_lines
from starsift.sources.records import ID_FIELDS, SIGNUP_FIELD, Reader, field_readers

logger = logging.getLogger(__name__)


def audit_fields(feed: DataFrame, signup_field: str = SIGNUP_FIELD) -> DataFrame:
    """Count missing, null, parsed and dropped values per record kind and top-level field.

    Returns one row for each expected or observed field. Logs a warning when an expected field has
    no usable value in any record, which usually means it was renamed upstream.
    """
    kind = F.col("kind")
    field = F.col("field")
    value = F.col("value")
    readers = {
        (record_kind, name): reader
        for record_kind in ID_FIELDS
        for name, reader in field_readers(record_kind, signup_field).items()
    }

    def is_parseable(record_kind: str, name: str, reader: Reader) -> Column:
        is_object = F.schema_of_variant(value).startswith("OBJECT")
        is_usable = is_object if name == "attributes" else reader(value).isNotNull()
        return F.when((kind == record_kind) & (field == name), is_usable)

    json_entries = F.explode(F.try_parse_json("line").cast("map<string, variant>"))
    valid_records = validate_lines(feed).filter(F.col("reason").isNull())
    observed = valid_records.select(
        "kind", json_entries.alias("field", "value")
    ).select(
        "kind",
        "field",
        (value.isNull() | F.is_variant_null(value)).alias("is_null"),
        F.coalesce(
            *(is_parseable(*key, reader) for key, reader in readers.items())
        ).alias("is_read"),
    )
    stack_args = [F.lit(item) for key in readers for item in (*key, True)]
    expected = feed.sparkSession.range(1).select(
        F.stack(F.lit(len(readers)), *stack_args)
    )
    counts = (
        observed.unionByName(
            expected.toDF("kind", "field", "listed"), allowMissingColumns=True
        )
        .groupBy("kind", "field")
        .agg(
            (F.count("listed") > 0).alias("expected"),
            F.count("is_null").alias("n_present"),
            F.count_if("is_null").alias("n_null"),
            F.count_if("is_read").alias("n_read"),
        )
    )
    counts = materialize(counts, "field-counts")

    # Every record has an ID, so the ID field's count is the record count (one row per kind).
    id_field = F.coalesce(
        *(F.when(kind == name, id_name) for name, id_name in ID_FIELDS.items())
    )
    totals = counts.filter(field == id_field).select(
        "kind", F.col("n_present").alias("n_records")
    )
    audit = counts.join(F.broadcast(totals), "kind").selectExpr(
        "kind",
        "field",
        "expected",
        "n_records",
        "n_records - n_present AS n_missing",
        "n_null",
        "n_read",
        "n_present - n_null - n_read AS n_lost",
    )
    for row in audit.filter("expected AND n_read = 0 AND n_records > 0").collect():
        logger.warning("no %s record has a usable %s", row.kind, row.field)
    return audit
