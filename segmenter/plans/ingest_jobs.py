"""Jobs over the raw export lines: ingest, quarantine and line quality."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from segmenter.functions.timekeys import key_epoch_seconds
from segmenter.functions.vectors import is_usable, vec_norm, zero_to_positive
from segmenter.plans.common import records, vector_lines
from segmenter.sources import lines as L

# Reasons a line is not usable for training, in the order they are checked.
QUALITY_CLASSES = ("short", "bad_tag", "bad_vector", "unusable", "usable")


def ingest_vector_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct records with parsed vectors; short and bad lines left out."""
    return records(spark, data_dir)


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rejected raw row with ``line``, ``day``, ``batch`` and ``reason``."""
    return L.quarantine(vector_lines(spark, data_dir))


def dedup_vector_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct ``(id, vector_text)`` before any vector parsing."""
    return L.dedup_records(vector_lines(spark, data_dir).select("line"))


def filter_malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows with at least three TAB-separated fields, unchanged."""
    return L.filter_malformed(vector_lines(spark, data_dir).select("line", "day", "batch"))


def parse_vector_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """``id``, ``vector_text`` and integer ``tag`` of each well-formed row."""
    return L.parse_records(vector_lines(spark, data_dir).select("line"))


def parse_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed vectors of every row with an integer tag and numeric tokens."""
    rows = L.parse_records(vector_lines(spark, data_dir).select("line"))
    rows = rows.where(L.vector_text_ok(F.col("vector_text")))
    vec = L.split_vector_text(F.col("vector_text"))
    return rows.select("id", vec.alias("vector")).withColumn("dim", F.size("vector"))


def line_classes(lines: DataFrame) -> DataFrame:
    """Adds ``quality``: short, bad_tag, bad_vector, unusable or usable.

    The vector is parsed in its own projection and tested in the next one;
    Catalyst keeps the two apart rather than copy the parse into every test.
    """
    df = L.classify(lines)
    df = df.withColumn("_vector", F.when(F.col("reason").isNull(), L.split_vector_text(F.col("vector_text"))))
    usable = is_usable(F.col("_vector"), null_elements=False)
    quality = F.coalesce(F.col("reason"), F.when(usable, F.lit("usable")).otherwise(F.lit("unusable")))
    return df.withColumn("quality", quality).drop("_vector")


def quality_counts(classified: DataFrame, group_col: str = "batch") -> DataFrame:
    """Per-group line counts of each quality class; they add up to ``lines``."""
    counts = [F.count(F.lit(1)).alias("lines")] + [
        F.count(F.when(F.col("quality") == c, 1)).alias(c) for c in QUALITY_CLASSES
    ]
    return classified.groupBy(group_col).agg(*counts)


def line_quality_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per export hour: lines, short, bad_tag, bad_vector, unusable, usable."""
    classified = line_classes(vector_lines(spark, data_dir).select("line", "batch"))
    return quality_counts(classified)


def top_devices_by_lines(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` ids with most kept lines (repeats count), with the number of
    distinct vector texts. A top-k: each task keeps n groups."""
    kept = L.kept_lines(vector_lines(spark, data_dir).select("line"))
    per_id = kept.groupBy("id").agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("vector_text").alias("distinct_vectors")
    )
    top = per_id.orderBy(F.col("lines").desc(), F.col("id").asc()).limit(n)
    w = Window.orderBy(F.col("lines").desc(), F.col("id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "id", "lines", "distinct_vectors")


def normal_id(col) -> F.Column:
    """Id without a leading byte-order mark and surrounding white space,
    lower-cased."""
    no_bom = F.regexp_replace(col, "^\ufeff", "")
    return F.lower(F.regexp_replace(no_bom, r"^\s+|\s+$", ""))


def suspicious_id_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normal forms shared by several raw ids, with the variants and lines.

    Counts are pre-aggregated per raw id before grouping by normal form, so
    a hot id (such as the placeholder) becomes one row per task."""
    kept = L.kept_lines(vector_lines(spark, data_dir).select("line"))
    per_raw = kept.groupBy("id").agg(F.count(F.lit(1)).alias("lines"))
    grouped = per_raw.groupBy(normal_id(F.col("id")).alias("normal_id")).agg(
        F.array_sort(F.collect_list("id")).alias("variants"), F.sum("lines").alias("lines")
    )
    return grouped.where(F.size("variants") >= 2)


def late_lines_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch: lines, lines landing an hour or more after the hour began,
    and the largest delay in minutes."""
    vl = vector_lines(spark, data_dir).select("batch", "arrived_at")
    delay_s = (F.unix_micros("arrived_at") - key_epoch_seconds(F.col("batch")) * F.lit(1_000_000)) / F.lit(1e6)
    df = vl.withColumn("_delay", delay_s)
    return df.groupBy("batch").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("_delay") >= 3600, 1)).alias("late_lines"),
        (F.max("_delay") / 60.0).alias("max_delay_minutes"),
    )


def window_points_last_day(spark: SparkSession, data_dir: str, end_batch: str = "2024031023") -> DataFrame:
    """Distinct records of the 24 batches ending at ``end_batch``.

    Hour keys are fixed-width ``yyyyMMddHH`` strings, so the window is a
    plain string range: it reaches the Parquet scan as pushed filters (and
    prunes partitions on a table partitioned by batch) before any parsing.
    """
    end = datetime.strptime(end_batch, "%Y%m%d%H")
    start_batch = (end - timedelta(hours=23)).strftime("%Y%m%d%H")
    vl = vector_lines(spark, data_dir)
    in_window = (F.col("batch") >= start_batch) & (F.col("batch") <= end_batch)
    lines = vl.where(in_window & F.col("batch").rlike(r"^[0-9]{10}\z")).select("line")
    return L.ingest_records(lines)


def shared_vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vectors (compared by value) held by at least two distinct ids.

    Grouping is on the parsed vector with -0.0 written as 0.0; records with
    NaN elements are left out. Pre-aggregated per (vector, id) first, so the
    default vector of a hot placeholder id shuffles one row per task."""
    recs = records(spark, data_dir)
    recs = recs.where(~F.exists("vector", lambda x: F.isnan(x)))
    recs = recs.withColumn("vector", zero_to_positive("vector"))
    per_id = recs.groupBy("vector", "id").agg(F.count(F.lit(1)).alias("records"))
    grouped = per_id.groupBy("vector").agg(F.count(F.lit(1)).alias("ids"), F.sum("records").alias("records"))
    return grouped.where(F.col("ids") >= 2)


def vector_norm_histogram(spark: SparkSession, data_dir: str, width: float = 0.1) -> DataFrame:
    """Records per norm bucket ``floor(norm / width)``; infinite or NaN norms
    are left out."""
    recs = records(spark, data_dir)
    norm = vec_norm("vector")
    df = recs.select(norm.alias("norm")).where(~F.isnan("norm") & (F.col("norm") != float("inf")))
    return df.groupBy(F.floor(F.col("norm") / width).cast("int").alias("bucket")).agg(
        F.count(F.lit(1)).alias("records")
    )


def dimension_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per position over usable records: count, mean, population stddev,
    min and max. Positions are exploded after a filter; the aggregate is
    partial, so its shuffle is a few rows per position and task."""
    recs = records(spark, data_dir).where(is_usable("vector"))
    ex = recs.select(F.posexplode("vector").alias("pos", "value"))
    return ex.groupBy(F.col("pos").cast("int").alias("pos")).agg(
        F.count(F.lit(1)).alias("records"),
        F.avg("value").alias("mean"),
        F.stddev_pop("value").alias("stddev"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )


# DuckDB statements of what the ingest jobs return, over a view named
# ``vector_lines``. The digit table maps every non-ASCII decimal digit to its
# ASCII value, as the tag rule reads digits of any script.
_DIGITS_FROM, _DIGITS_TO = L._unicode_digit_table()

VECTOR_LINE_FIELDS_SQL = rf"""
fields AS (
    SELECT line, day, batch, string_split(regexp_replace(line, '\t+$', ''), chr(9)) AS fs
    FROM vector_lines
),
parsed AS (
    SELECT line, day, batch, len(fs) AS n_fields, fs[1] AS id, fs[2] AS vector_text,
           translate(fs[3], '{_DIGITS_FROM}', '{_DIGITS_TO}') AS ascii_tag
    FROM fields
),
tagged AS (
    SELECT *, CASE WHEN regexp_matches(ascii_tag, '^[+-]?[0-9]+$') THEN try_cast(ascii_tag AS INTEGER) END AS tag,
           regexp_matches(regexp_replace(vector_text, ',+$', ''), '{L.VECTOR_TEXT_RE2}') AS vector_ok
    FROM parsed
),
classified AS (
    SELECT *, CASE WHEN n_fields < 3 THEN 'short'
                   WHEN tag IS NULL THEN 'bad_tag'
                   WHEN NOT coalesce(vector_ok, false) THEN 'bad_vector' END AS reason
    FROM tagged
)"""

FILTER_MALFORMED_LINES_SQL = f"""
WITH {VECTOR_LINE_FIELDS_SQL}
SELECT line, day, batch FROM classified WHERE n_fields >= 3
"""

PARSE_VECTOR_RECORDS_SQL = f"""
WITH {VECTOR_LINE_FIELDS_SQL}
SELECT id, vector_text, tag FROM classified WHERE n_fields >= 3 AND tag IS NOT NULL
"""

DEDUP_VECTOR_RECORDS_SQL = f"""
WITH {VECTOR_LINE_FIELDS_SQL}
SELECT DISTINCT id, vector_text FROM classified WHERE n_fields >= 3 AND tag IS NOT NULL
"""

INGEST_VECTOR_LINES_SQL = f"""
WITH {VECTOR_LINE_FIELDS_SQL},
records AS (SELECT DISTINCT id, vector_text FROM classified WHERE reason IS NULL)
SELECT id, vector_text,
       list_transform(string_split(regexp_replace(vector_text, ',+$', ''), ','), lambda x: CAST(x AS DOUBLE)) AS vector
FROM records
"""

QUARANTINE_BAD_LINES_SQL = f"""
WITH {VECTOR_LINE_FIELDS_SQL}
SELECT line, day, batch, reason FROM classified WHERE reason IS NOT NULL
"""

LINE_QUALITY_BY_BATCH_SQL = f"""
WITH {VECTOR_LINE_FIELDS_SQL},
vectors AS (
    SELECT batch, reason,
           list_transform(string_split(regexp_replace(vector_text, ',+$', ''), ','),
                          lambda x: TRY_CAST(x AS DOUBLE)) AS v
    FROM classified
),
q AS (
    SELECT batch, coalesce(reason, CASE WHEN len(v) > 0
            AND list_aggregate(list_transform(v, lambda x: isfinite(x)), 'bool_and')
            AND list_aggregate(list_transform(v, lambda x: x <> 0), 'bool_or') THEN 'usable' ELSE 'unusable' END) AS quality
    FROM vectors
)
SELECT batch, count(*) AS lines,
       count(*) FILTER (WHERE quality = 'short') AS short,
       count(*) FILTER (WHERE quality = 'bad_tag') AS bad_tag,
       count(*) FILTER (WHERE quality = 'bad_vector') AS bad_vector,
       count(*) FILTER (WHERE quality = 'unusable') AS unusable,
       count(*) FILTER (WHERE quality = 'usable') AS usable
FROM q GROUP BY batch
"""

TOP_DEVICES_BY_LINES_SQL = f"""
WITH {VECTOR_LINE_FIELDS_SQL},
per_id AS (
    SELECT id, count(*) AS lines, count(DISTINCT vector_text) AS distinct_vectors
    FROM classified WHERE reason IS NULL GROUP BY id
)
SELECT CAST(row_number() OVER (ORDER BY lines DESC, id ASC) AS INTEGER) AS rank, id, lines, distinct_vectors
FROM per_id ORDER BY lines DESC, id ASC LIMIT 20
"""

LATE_LINES_BY_BATCH_SQL = r"""
WITH d AS (
    SELECT batch, epoch(arrived_at) - epoch(strptime(batch, '%Y%m%d%H')::TIMESTAMP) AS delay FROM vector_lines
)
SELECT batch, count(*) AS lines, count(*) FILTER (WHERE delay >= 3600) AS late_lines,
       max(delay) / 60.0 AS max_delay_minutes
FROM d GROUP BY batch
"""

_PARSED_RECORDS_SQL = f"""(
    WITH {VECTOR_LINE_FIELDS_SQL},
    records AS (SELECT DISTINCT id, vector_text FROM classified WHERE reason IS NULL)
    SELECT id, vector_text,
           list_transform(string_split(regexp_replace(vector_text, ',+$', ''), ','), lambda x: CAST(x AS DOUBLE)) AS v
    FROM records
)"""

WINDOW_POINTS_LAST_DAY_SQL = f"""
WITH {VECTOR_LINE_FIELDS_SQL},
records AS (
    SELECT DISTINCT id, vector_text FROM classified
    WHERE reason IS NULL AND batch BETWEEN '2024031000' AND '2024031023'
)
SELECT id, vector_text,
       list_transform(string_split(regexp_replace(vector_text, ',+$', ''), ','), lambda x: CAST(x AS DOUBLE)) AS vector
FROM records
"""

SUSPICIOUS_ID_VARIANTS_SQL = f"""
WITH {VECTOR_LINE_FIELDS_SQL},
kept AS (SELECT id FROM classified WHERE reason IS NULL),
per_raw AS (SELECT id, count(*) AS lines FROM kept GROUP BY id),
normal AS (
    SELECT lower(regexp_replace(regexp_replace(id, '^\\x{{FEFF}}', ''), '^\\s+|\\s+$', '', 'g')) AS normal_id, id, lines
    FROM per_raw
)
SELECT normal_id, list(id ORDER BY id) AS variants, sum(lines) AS lines
FROM normal GROUP BY normal_id HAVING count(*) >= 2
"""

VECTOR_NORM_HISTOGRAM_SQL = f"""
WITH n AS (
    SELECT sqrt(list_reduce(list_prepend(0.0::DOUBLE, list_transform(v, lambda x: x * x)), lambda s, x: s + x)) AS norm
    FROM {_PARSED_RECORDS_SQL}
)
SELECT CAST(floor(norm / 0.1) AS INTEGER) AS bucket, count(*) AS records
FROM n WHERE isfinite(norm) GROUP BY 1
"""

DIMENSION_STATS_SQL = f"""
WITH u AS (
    SELECT v FROM {_PARSED_RECORDS_SQL}
    WHERE len(v) > 0 AND list_aggregate(list_transform(v, lambda x: isfinite(x)), 'bool_and')
      AND list_aggregate(list_transform(v, lambda x: x <> 0), 'bool_or')
),
e AS (SELECT generate_subscripts(v, 1) - 1 AS pos, unnest(v) AS x FROM u)
SELECT CAST(pos AS INTEGER) AS pos, count(*) AS records, avg(x) AS mean, stddev_pop(x) AS stddev,
       min(x) AS min, max(x) AS max
FROM e GROUP BY pos
"""

SHARED_VECTOR_GROUPS_SQL = f"""
WITH r AS (
    SELECT id, list_transform(v, lambda x: x + 0.0) AS vector FROM {_PARSED_RECORDS_SQL}
    WHERE NOT list_aggregate(list_transform(v, lambda x: isnan(x)), 'bool_or')
)
SELECT vector, count(DISTINCT id) AS ids, count(*) AS records
FROM r GROUP BY vector HAVING count(DISTINCT id) >= 2
"""
