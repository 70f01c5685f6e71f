"""Operators over landed CSV lines: deliveries, parsing, malformed and kept lines.

Input rows are landed lines: ``line_id, entity, batch_id, landed_at, line_no,
line``. A *delivery* is all lines with one entity, batch id and landing time;
its line 1 is the CSV header and the remaining non-empty lines are data.

A delivery's status is, in this order of precedence:

- ``repeat``: an earlier delivery (by landing time) of the same entity and
  batch id exists, so the batch is already taken;
- ``header_mismatch``: its header differs, exactly, from the entity's
  expected header (by default that of the entity's first delivery);
- ``accepted``.

Per-delivery tables have one row per delivery, so windows over them are
cheap; per-line work is a single pass with JVM-side expressions.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.functions.csv import field_count, split_csv
from shoplake.schemas import ENTITIES

DELIVERY = ["entity", "batch_id", "landed_at"]


def _entity_map(values: Mapping[str, object]) -> Column:
    return F.create_map(*[x for k, v in values.items() for x in (F.lit(k), F.lit(v))])


def entity_width(entity: Column) -> Column:
    """Declared column count of each landed entity (NULL for an unknown one)."""
    return _entity_map({name: e.width for name, e in ENTITIES.items()})[entity]


def is_data_line() -> Column:
    """Lines after the header that are not empty."""
    return (F.col("line_no") > 1) & (F.col("line") != "")


def data_lines(lines: DataFrame) -> DataFrame:
    """Lines after the header that are not empty."""
    return lines.where(is_data_line())


def parsed_lines(lines: DataFrame) -> DataFrame:
    """Every data line split into string fields, with its field count; nothing rejected."""
    fields = split_csv(F.col("line"))
    return (data_lines(lines)
            .select("line_id", "entity", "batch_id", "landed_at", "line_no", "line",
                    fields.alias("fields"))
            .withColumn("field_count", F.size("fields")))


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Data lines with more CSV fields than their entity's declared width."""
    counted = data_lines(lines).select(
        "line_id", "entity", field_count(F.col("line")).alias("field_count"),
        entity_width(F.col("entity")).alias("width"))
    return counted.where(F.col("field_count") > F.col("width"))


def deliveries(lines: DataFrame, expected_headers: Mapping[str, str] | None = None) -> DataFrame:
    """One row per delivery with its header, line counts and status.

    Columns: entity, batch_id, landed_at, first_line_id, header, data_lines,
    blank_lines, malformed_lines, expected_header, status.
    """
    data = is_data_line()
    per_delivery = (lines.groupBy(*DELIVERY).agg(
        F.min("line_id").alias("first_line_id"),
        F.max(F.when(F.col("line_no") == 1, F.col("line"))).alias("header"),
        F.count_if(data).alias("data_lines"),
        F.count_if(F.col("line") == "").alias("blank_lines"),
        F.count_if(data & (field_count(F.col("line")) > entity_width(F.col("entity"))))
        .alias("malformed_lines")))
    arrival = ["landed_at", "first_line_id"]
    taken_before = F.row_number().over(Window.partitionBy("entity", "batch_id").orderBy(*arrival)) > 1
    if expected_headers is None:
        expected = F.first("header").over(
            Window.partitionBy("entity").orderBy("landed_at", "batch_id", "first_line_id")
            .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    else:
        expected = _entity_map(dict(expected_headers))[F.col("entity")]
    status = (F.when(taken_before, F.lit("repeat"))
              .when(F.col("header").isNull() | (F.col("header") != F.col("expected_header")),
                    F.lit("header_mismatch"))
              .otherwise(F.lit("accepted")))
    return (per_delivery.withColumn("expected_header", expected)
            .withColumn("status", status))


def landing_status(d: DataFrame, expected_headers: Mapping[str, str] | None = None) -> DataFrame:
    """Add the ``status`` with which deliveries land; ``landed`` marks those that already have.

    A delivery with another header is rejected and leaves its batch id free, so
    that a corrected one can follow. Of the others, the first to arrive takes
    the id. Without declared headers the entity's first delivery sets its header.
    """
    arrival = [F.desc("landed"), "landed_at", "first_line_id"]
    if expected_headers is None:
        expected = F.first("header").over(Window.partitionBy("entity").orderBy(*arrival, "batch_id")
                                          .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    else:
        expected = _entity_map(dict(expected_headers))[F.col("entity")]
    matches = F.col("header").eqNullSafe(F.col("expected_header")) & F.col("header").isNotNull()
    first = F.row_number().over(Window.partitionBy("entity", "batch_id", "matches").orderBy(*arrival)) == 1
    return (d.withColumn("expected_header", expected).withColumn("matches", matches).withColumn(
        "status", F.when(~F.col("matches"), F.lit("header_mismatch")).when(first, F.lit("accepted"))
        .otherwise(F.lit("repeat"))).drop("expected_header", "matches"))


def staging_deliveries(lines: DataFrame) -> DataFrame:
    """One row per delivery with the ``status`` that it gets when all land with the declared headers."""
    d = deliveries(lines).drop("expected_header", "status").withColumn("landed", F.lit(False))
    return landing_status(d, staging_headers()).drop("landed")


def header_mismatches(lines: DataFrame) -> DataFrame:
    """Deliveries whose header differs from that of their entity's first delivery."""
    d = deliveries(lines)
    return (d.where(F.col("header").isNull() | (F.col("header") != F.col("expected_header")))
            .select("entity", "batch_id", "landed_at", "header"))


def accepted_lines(lines: DataFrame) -> DataFrame:
    """All lines of the batches that staging takes (header and blank lines included).

    A rejected batch that is resent with the right header counts like any other.
    """
    accepted = staging_deliveries(lines).where(F.col("status") == "accepted").select(*DELIVERY)
    return lines.join(accepted, DELIVERY, "left_semi")


def kept_lines(lines: DataFrame) -> DataFrame:
    """Data lines of accepted deliveries that staging keeps, split into fields.

    Lines with more fields than the entity's width are left out; shorter
    lines are kept and read as NULL-padded.
    """
    parsed = parsed_lines(accepted_lines(lines))
    return parsed.where(F.col("field_count") <= entity_width(F.col("entity")))


def staging_headers() -> dict[str, str]:
    """The declared header of every entity, which staging requires."""
    return {name: e.header for name, e in ENTITIES.items()}
