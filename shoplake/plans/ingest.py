"""Jobs over the landed CSV lines: parsing, checks, numbering, key repair.

These jobs read ``landed_csv_lines`` from a folder and return DataFrames
without writing anything. Staging itself, which lands batches and replaces
tables, is in :mod:`shoplake.plans.staging`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplake.functions.convert import converter
from shoplake.functions.csv import field
from shoplake.operators import cleaning, landing, sequence
from shoplake.schemas import ENTITIES, entity
from shoplake.session import work_dir
from shoplake.sources.tables import landed_lines


def positioned_kept_lines(lines: DataFrame) -> DataFrame:
    """Kept data lines of accepted batches (declared headers), with their
    1-based arrival ``position`` per entity in (landing time, line) order."""
    kept = landing.kept_lines(lines)
    return sequence.with_sequence(kept, ["entity"], ["landed_at", "line_id"],
                                  sequence.arrival_buckets(), out="position")


def read_landed_csv_job(spark: SparkSession, root: str) -> DataFrame:
    """Every data line of every delivery split into string fields."""
    return landing.parsed_lines(landed_lines(spark, root)).select(
        "line_id", "entity", "batch_id", "landed_at", "line_no", "fields", "field_count")


def malformed_csv_rows_job(spark: SparkSession, root: str) -> DataFrame:
    """Data lines with more CSV fields than their entity's declared width."""
    _, rejected = split_malformed(landed_lines(spark, root), work_dir(spark, "parsed"))
    return rejected.select("line_id", "entity", "field_count", "width")


def split_malformed(lines: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Parse all data lines once and store them at ``path``; returns the kept and the rejected ones.

    A line is rejected if it has more fields than its entity's ``width``.
    """
    parsed = landing.parsed_lines(lines).withColumn("width", landing.entity_width(F.col("entity")))
    too_wide = F.coalesce(F.col("field_count") > F.col("width"), F.lit(False))
    parsed.withColumn("rejected", too_wide).write.partitionBy("rejected").parquet(path)
    stored = lines.sparkSession.read.schema(parsed.schema.add("rejected", "boolean")).parquet(path)
    return stored.where("NOT rejected").drop("rejected"), stored.where("rejected").drop("rejected")


def header_mismatch_batches_job(spark: SparkSession, root: str) -> DataFrame:
    """Deliveries whose header differs from that of their entity's first delivery."""
    return landing.header_mismatches(landed_lines(spark, root))


def landing_batch_summary_job(spark: SparkSession, root: str) -> DataFrame:
    """Every delivery with its status (accepted, repeat, header_mismatch) and line counts."""
    return landing.deliveries(landed_lines(spark, root)).select(
        "entity", "batch_id", "landed_at", "status", "data_lines", "blank_lines", "malformed_lines")


def arrival_row_numbers_job(spark: SparkSession, root: str) -> DataFrame:
    """Gapless 1..N numbering of each entity's data lines in arrival order."""
    data = landing.data_lines(landed_lines(spark, root)).select("line_id", "entity", "landed_at")
    return (sequence.with_sequence(data, ["entity"], ["landed_at", "line_id"],
                                   sequence.arrival_buckets())
            .select("line_id", "entity", "row_number"))


def repair_keys_job(spark: SparkSession, root: str) -> DataFrame:
    """Key before and after repair for every kept line of every entity."""
    kept = positioned_kept_lines(landed_lines(spark, root)).withColumn(
        "key_before", cleaning.first_field_key())
    return (cleaning.repair_keys(kept, ["entity"], "key_before", "position", "key_after")
            .select("line_id", "entity", "key_before", "key_after"))


def conform_types_job(spark: SparkSession, root: str, entity_name: str = "orders") -> DataFrame:
    """Kept landed lines of one entity converted to its declared types."""
    e = entity(entity_name)
    kept = landing.kept_lines(landed_lines(spark, root))
    kept = kept.where(F.col("entity") == e.name)
    return cleaning.conform(kept, e, keep=["line_id"]).drop("failed_column")


def key_repair_replay_job(spark: SparkSession, root: str, entity_name: str = "customers") -> DataFrame:
    """Final keys when one entity is staged batch by batch, in arrival order."""
    e = entity(entity_name)
    kept = positioned_kept_lines(landed_lines(spark, root)).where(F.col("entity") == e.name)
    # One row per accepted batch of the entity: a small table, numbered in run order.
    batches = (kept.select("landed_at", "batch_id").distinct()
               .withColumn("batch_index", F.row_number().over(
                   Window.orderBy("landed_at", "batch_id"))))
    indexed = kept.join(batches, ["landed_at", "batch_id"]).withColumn("key", cleaning.first_field_key())
    return (cleaning.replay_key_repair(indexed, "key", "batch_index", "position", e.key)
            .select("line_id", e.key))


def _failed_column(entity_col: Column, renumbered: Column) -> Column:
    """First column whose non-empty text fails conversion; a key that repair replaces is no fault."""
    expr = F
    for name, e in ENTITIES.items():
        faults = []
        for i, f in enumerate(e.schema.fields):
            if f.dataType.simpleString() != "string":
                text = field(F.col("fields"), i)
                fault = text.isNotNull() & converter(f.dataType)(text).isNull()
                faults.append(F.when(fault & ~renumbered if i == 0 else fault, F.lit(f.name)))
        expr = expr.when(entity_col == name, F.coalesce(*faults, F.lit(None).cast("string")))
    return expr


def quarantine_reasons(parsed: DataFrame, renumbered: Column) -> DataFrame:
    """Parsed data lines that staging cannot load, with the first reason
    (too_many_fields, null_key, bad_value), the column at fault for a bad
    value, and the raw line. ``renumbered`` tells whether key repair replaced the keys."""
    width = landing.entity_width(F.col("entity"))
    required = F.col("entity").isin([n for n, e in ENTITIES.items() if e.key_required])
    reason = (F.when(F.col("field_count") > width, F.lit("too_many_fields"))
              .when(required & ~renumbered & cleaning.first_field_key().isNull(), F.lit("null_key"))
              .when(F.col("_failed").isNotNull(), F.lit("bad_value")))
    return (parsed.withColumn("_failed", _failed_column(F.col("entity"), renumbered)).withColumn("reason", reason)
            .where(F.col("reason").isNotNull())
            .withColumn("column", F.when(F.col("reason") == "bad_value", F.col("_failed")))
            .select("line_id", "entity", "batch_id", "reason", "column", "line"))


def quarantine(lines: DataFrame) -> DataFrame:
    """Data lines of accepted batches (declared headers) that staging cannot load."""
    parsed = landing.parsed_lines(landing.accepted_lines(lines))
    kept = parsed.where(F.col("field_count") <= landing.entity_width(F.col("entity")))
    # At most one row per entity.
    repeats = (cleaning.repeated_key_groups(kept.withColumn("_key", cleaning.first_field_key()), ["entity"], "_key")
               .withColumn("_repeats", F.lit(True)))
    return quarantine_reasons(parsed.join(F.broadcast(repeats), "entity", "left"), F.coalesce("_repeats", F.lit(False)))


def staging_load_report(lines: DataFrame) -> DataFrame:
    """A dry run of staging for every entity, from the landed lines alone.

    Per entity: deliveries by status, data lines of accepted batches, lines
    kept, quarantined lines by first reason, and whether keys repeat (so
    staging would renumber them).
    """
    d = landing.staging_deliveries(lines)
    per_delivery = d.groupBy("entity").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_if(F.col("status") == "accepted").alias("accepted"),
        F.count_if(F.col("status") == "repeat").alias("repeats"),
        F.count_if(F.col("status") == "header_mismatch").alias("header_mismatches"))
    parsed = landing.parsed_lines(landing.accepted_lines(lines))
    reasons = quarantine(lines).groupBy("entity").agg(
        F.count_if(F.col("reason") == "too_many_fields").alias("too_many_fields"),
        F.count_if(F.col("reason") == "null_key").alias("null_key"),
        F.count_if(F.col("reason") == "bad_value").alias("bad_value"))
    kept = parsed.where(F.col("field_count") <= landing.entity_width(F.col("entity")))
    per_line = kept.groupBy("entity").agg(F.count(F.lit(1)).alias("kept_lines"))
    renumbered = (cleaning.repeated_key_groups(kept.withColumn("_key", cleaning.first_field_key()),
                                               ["entity"], "_key")
                  .withColumn("renumbered", F.lit(True)))
    counts = ["deliveries", "accepted", "repeats", "header_mismatches", "kept_lines",
              "too_many_fields", "null_key", "bad_value"]
    return (per_delivery.join(per_line, "entity", "left").join(reasons, "entity", "left")
            .join(renumbered, "entity", "left")
            .fillna(0, subset=counts).fillna(False, subset=["renumbered"])
            .select("entity", *counts, "renumbered"))


def staging_load_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Per entity, what staging would make of all landed batches, without writing."""
    return staging_load_report(landed_lines(spark, root))


def quarantine_trend(lines: DataFrame) -> DataFrame:
    """Per entity and day on which batches were accepted: data lines, and quarantined ones by reason.

    The share is NULL on a day without data lines.
    """
    reasons = ["too_many_fields", "null_key", "bad_value"]
    batch = ["entity", "batch_id"]
    accepted = landing.staging_deliveries(lines).where("status = 'accepted'")
    bad = quarantine(lines).groupBy(*batch).agg(*[F.count_if(F.col("reason") == r).alias(r) for r in reasons])
    per_day = (accepted.select(*batch, F.to_date("landed_at").alias("landed_day"), "data_lines")
               .join(bad, batch, "left").groupBy("entity", "landed_day")
               .agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ["data_lines", *reasons]]))
    total = sum((F.col(r) for r in reasons), F.lit(0))
    return per_day.withColumn("quarantined_share", F.try_divide(total, F.col("data_lines")))


def quarantine_trend_job(spark: SparkSession, root: str) -> DataFrame:
    """Quarantined lines per entity, landing day and reason, to spot a source that starts sending bad values."""
    return quarantine_trend(landed_lines(spark, root))


def quarantine_bad_rows_job(spark: SparkSession, root: str) -> DataFrame:
    """Store the data lines of accepted batches that staging cannot load, with their
    raw text; return them with reason and column."""
    path = work_dir(spark, "quarantine")
    quarantine(landed_lines(spark, root)).write.parquet(path)
    return spark.read.parquet(path).drop("line")


# --- result SQL: the same results stated in plain SQL ------------------------

_WIDTHS = " ".join(f"WHEN '{n}' THEN {e.width}" for n, e in ENTITIES.items())
_HEADERS = " ".join(f"WHEN '{n}' THEN '{e.header}'" for n, e in ENTITIES.items())
_TOKENS = """regexp_extract_all(',' || line, ',("(?:[^"]|"")*(?:"[^,]*|$)|[^,]*)', 1)"""
_UNQUOTE = ("""list_transform(TOKENS, lambda x: CASE WHEN starts_with(x, '"') THEN """
            """replace(regexp_extract(x, '^"((?:[^"]|"")*)', 1), '""', '"') """
            """|| regexp_extract(x, '^"(?:[^"]|"")*"(.*)$', 1) ELSE x END)""").replace("TOKENS", _TOKENS)

DELIVERIES_SQL = f"""
SELECT *, row_number() OVER (PARTITION BY entity, batch_id ORDER BY landed_at, first_line_id) > 1 AS repeat
FROM (SELECT entity, batch_id, landed_at, min(line_id) AS first_line_id,
             max(CASE WHEN line_no = 1 THEN line END) AS header
      FROM landed_csv_lines GROUP BY entity, batch_id, landed_at)
"""

# Of the deliveries with the declared header, the first one takes the batch id.
_STAGING_DELIVERIES = f"""
SELECT *, header_ok AND row_number() OVER (PARTITION BY entity, batch_id, header_ok ORDER BY landed_at, first_line_id) = 1 AS accepted
FROM (SELECT *, coalesce(header = CASE entity {_HEADERS} END, false) AS header_ok FROM ({DELIVERIES_SQL}))
"""

_ACCEPTED = f"""
SELECT l.* FROM landed_csv_lines l JOIN ({_STAGING_DELIVERIES}) d USING (entity, batch_id, landed_at) WHERE d.accepted
"""

_PARSED = f"""
SELECT *, {_UNQUOTE} AS fields, len({_TOKENS}) AS field_count, CASE entity {_WIDTHS} END AS width
FROM SOURCE WHERE line_no > 1 AND line <> ''
"""

READ_LANDED_CSV_SQL = f"""
SELECT line_id, entity, batch_id, landed_at, line_no, fields, CAST(field_count AS INTEGER) AS field_count
FROM ({_PARSED.replace('SOURCE', 'landed_csv_lines')})
"""

MALFORMED_CSV_ROWS_SQL = f"""
SELECT line_id, entity, CAST(field_count AS INTEGER) AS field_count, width
FROM ({_PARSED.replace('SOURCE', 'landed_csv_lines')}) WHERE field_count > width
"""

HEADER_MISMATCH_BATCHES_SQL = f"""
SELECT entity, batch_id, landed_at, header FROM (
  SELECT *, first_value(header) OVER (PARTITION BY entity ORDER BY landed_at, batch_id, first_line_id) AS expected
  FROM ({DELIVERIES_SQL}))
WHERE header IS DISTINCT FROM expected
"""

LANDING_BATCH_SUMMARY_SQL = f"""
WITH d AS (SELECT *, first_value(header) OVER (PARTITION BY entity ORDER BY landed_at, batch_id, first_line_id)
                     AS expected FROM ({DELIVERIES_SQL})),
c AS (SELECT entity, batch_id, landed_at,
             count(*) FILTER (WHERE line_no > 1 AND line <> '') AS data_lines,
             count(*) FILTER (WHERE line = '') AS blank_lines,
             count(*) FILTER (WHERE line_no > 1 AND line <> ''
                              AND len({_TOKENS}) > CASE entity {_WIDTHS} END) AS malformed_lines
      FROM landed_csv_lines GROUP BY ALL)
SELECT d.entity, d.batch_id, d.landed_at,
       CASE WHEN d.repeat THEN 'repeat' WHEN d.header IS DISTINCT FROM d.expected THEN 'header_mismatch'
            ELSE 'accepted' END AS status, c.data_lines, c.blank_lines, c.malformed_lines
FROM d JOIN c USING (entity, batch_id, landed_at)
"""

ARRIVAL_ROW_NUMBERS_SQL = """
SELECT line_id, entity, row_number() OVER (PARTITION BY entity ORDER BY landed_at, line_id) AS row_number
FROM landed_csv_lines WHERE line_no > 1 AND line <> ''
"""

KEPT_LINES_SQL = f"""
SELECT *, CASE WHEN regexp_full_match(fields[1], '[+-]?[0-9]+') THEN TRY_CAST(fields[1] AS BIGINT) END AS key,
       row_number() OVER (PARTITION BY entity ORDER BY landed_at, line_id) AS position
FROM ({_PARSED.replace('SOURCE', '(' + _ACCEPTED + ')')}) WHERE field_count <= width
"""

REPAIR_KEYS_SQL = f"""
WITH k AS ({KEPT_LINES_SQL}),
r AS (SELECT DISTINCT entity FROM (SELECT entity, key FROM k GROUP BY ALL HAVING count(*) > 1))
SELECT line_id, k.entity, key AS key_before,
       CASE WHEN r.entity IS NOT NULL THEN position ELSE key END AS key_after
FROM k LEFT JOIN r ON r.entity = k.entity
"""


def _convert_sql(expr: str, type_name: str) -> str:
    if type_name == "bigint":
        return f"CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') THEN TRY_CAST({expr} AS BIGINT) END"
    if type_name == "double":
        return (f"CASE WHEN regexp_full_match({expr}, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') "
                f"THEN TRY_CAST({expr} AS DOUBLE) END")
    if type_name == "timestamp":
        return (f"coalesce(CASE WHEN regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
                f"THEN TRY_STRPTIME({expr}, '%Y-%m-%d %H:%M:%S') END, "
                f"CASE WHEN regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}Z') "
                f"THEN TRY_STRPTIME({expr}, '%Y-%m-%dT%H:%M:%SZ') END)")
    if type_name == "boolean":
        return f"CASE {expr} WHEN 'true' THEN true WHEN 'false' THEN false END"
    return expr


_ORDER_FIELDS = ENTITIES["orders"].schema.fields
CONFORM_TYPES_SQL = f"""
SELECT line_id,
       {', '.join(_convert_sql(f"NULLIF(fields[{i + 1}], '')", f.dataType.simpleString()) + ' AS ' + f.name
                  for i, f in enumerate(_ORDER_FIELDS))},
       CAST({' + '.join(f"(NULLIF(fields[{i + 1}], '') IS NOT NULL AND "
                        f"({_convert_sql(f'NULLIF(fields[{i + 1}], %s)' % repr(''), f.dataType.simpleString())}) IS NULL)::INT"
                        for i, f in enumerate(_ORDER_FIELDS) if f.dataType.simpleString() != 'string')}
            AS INTEGER) AS failed_fields
FROM ({_PARSED.replace('SOURCE', '(' + _ACCEPTED + ')')}) WHERE entity = 'orders' AND field_count <= width
"""


def _first_failed_sql() -> str:
    cases = []
    for name, e in ENTITIES.items():
        checks = [f"WHEN {'NOT renumbered AND ' if i == 0 else ''}NULLIF(fields[{i + 1}], '') IS NOT NULL AND "
                  f"({_convert_sql(f'NULLIF(fields[{i + 1}], %s)' % repr(''), f.dataType.simpleString())}) IS NULL "
                  f"THEN '{f.name}'"
                  for i, f in enumerate(e.schema.fields) if f.dataType.simpleString() != "string"]
        cases.append(f"WHEN entity = '{name}' THEN (CASE {' '.join(checks)} END)")
    return f"CASE {' '.join(cases)} END"


QUARANTINE_BAD_ROWS_SQL = f"""
SELECT line_id, entity, batch_id, reason, CASE WHEN reason = 'bad_value' THEN failed END AS "column" FROM (
  SELECT *, CASE WHEN field_count > width THEN 'too_many_fields'
                 WHEN entity IN ('customers', 'products') AND NOT renumbered
                      AND ({_convert_sql('fields[1]', 'bigint')}) IS NULL THEN 'null_key'
                 WHEN failed IS NOT NULL THEN 'bad_value' END AS reason
  FROM (SELECT *, {_first_failed_sql()} AS failed
        FROM (SELECT *, entity IN (SELECT entity FROM ({KEPT_LINES_SQL}) GROUP BY entity, key HAVING count(*) > 1) AS renumbered
              FROM ({_PARSED.replace('SOURCE', '(' + _ACCEPTED + ')')}))))
WHERE reason IS NOT NULL
"""

STAGING_LOAD_REPORT_SQL = f"""
WITH dl AS (SELECT entity, count(*) AS deliveries, count(*) FILTER (WHERE accepted) AS accepted,
                   count(*) FILTER (WHERE header_ok AND NOT accepted) AS repeats,
                   count(*) FILTER (WHERE NOT header_ok) AS header_mismatches
            FROM ({_STAGING_DELIVERIES}) GROUP BY entity),
k AS (SELECT entity, count(*) AS kept_lines FROM ({KEPT_LINES_SQL}) GROUP BY entity),
q AS (SELECT entity, count(*) FILTER (WHERE reason = 'too_many_fields') AS too_many_fields,
             count(*) FILTER (WHERE reason = 'null_key') AS null_key,
             count(*) FILTER (WHERE reason = 'bad_value') AS bad_value
      FROM ({QUARANTINE_BAD_ROWS_SQL}) GROUP BY entity),
r AS (SELECT DISTINCT entity FROM (SELECT entity, key FROM ({KEPT_LINES_SQL}) GROUP BY ALL HAVING count(*) > 1))
SELECT dl.entity, deliveries, accepted, repeats, header_mismatches, coalesce(kept_lines, 0) AS kept_lines,
       coalesce(too_many_fields, 0) AS too_many_fields, coalesce(null_key, 0) AS null_key,
       coalesce(bad_value, 0) AS bad_value, r.entity IS NOT NULL AS renumbered
FROM dl LEFT JOIN k USING (entity) LEFT JOIN q USING (entity) LEFT JOIN r ON r.entity = dl.entity
"""

QUARANTINE_TREND_SQL = f"""
WITH a AS (SELECT entity, batch_id, CAST(d.landed_at AS DATE) AS landed_day,
                  count(*) FILTER (WHERE line_no > 1 AND line <> '') AS data_lines
           FROM ({_ACCEPTED}) d GROUP BY ALL),
q AS (SELECT entity, batch_id, count(*) FILTER (WHERE reason = 'too_many_fields') AS too_many_fields,
             count(*) FILTER (WHERE reason = 'null_key') AS null_key,
             count(*) FILTER (WHERE reason = 'bad_value') AS bad_value
      FROM ({QUARANTINE_BAD_ROWS_SQL}) GROUP BY ALL)
SELECT entity, landed_day, sum(data_lines) AS data_lines, coalesce(sum(too_many_fields), 0) AS too_many_fields,
       coalesce(sum(null_key), 0) AS null_key, coalesce(sum(bad_value), 0) AS bad_value,
       (coalesce(sum(too_many_fields), 0) + coalesce(sum(null_key), 0) + coalesce(sum(bad_value), 0))
       / nullif(sum(data_lines), 0) AS quarantined_share
FROM a LEFT JOIN q USING (entity, batch_id) GROUP BY entity, landed_day
"""
