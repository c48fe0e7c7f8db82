"""Jobs over time: segments as they were known, segment periods, spells of
inactivity, audiences of several days, and export hours that fall short."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from segmenter.functions.timekeys import format_key, parse_key, shift_key
from segmenter.functions.vectors import is_usable
from segmenter.operators.nearest import CenterModel, label_points
from segmenter.plans import ingest_jobs, label_jobs
from segmenter.plans.common import NEW_RUN, OLD_RUN, saved_model, snapshots, vector_lines
from segmenter.sources import sinks
from segmenter.sources.centers import load_centers
from segmenter.sources.lines import ingest_records, kept_lines, split_vector_text
from segmenter.sources.tables import read_table

DAY, HOUR = "yyyyMMdd", "yyyyMMddHH"


def day_of(key: str) -> Column:
    """A day key as a date."""
    return parse_key(key, DAY).cast("date")


def utc_date(moment: str) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(moment) / 86_400_000_000).cast("int"))


def known_lines(lines: DataFrame, lists: DataFrame) -> DataFrame:
    """For each ``(day, id)`` of ``lists``, the line of that id that was the
    newest one known when the day began: ``day, id, batch, vector_text``.

    An as-of join without pairs. Lines are first reduced to the best one of an
    id for each day on which lines became known, then a running maximum passes
    over them and the lists together. A device with very many lines is a few
    rows by then."""
    usable = lines.where(is_usable(split_vector_text(F.col("vector_text")), null_elements=False))
    since = F.date_format(F.date_add(utc_date("arrived_at"), 1), DAY)
    best = Window.partitionBy("id", "day").orderBy(F.desc("batch"), F.desc("arrived_at"), "vector_text")
    daily = usable.select("id", since.alias("day"), "batch", "arrived_at", "vector_text")
    daily = daily.withColumn("_place", F.row_number().over(best)).where("_place = 1")
    # Lines of different days never arrive at the same time, so texts are not compared here.
    line = F.struct("batch", "arrived_at", "vector_text")
    events = daily.select("id", "day", line.alias("line"), F.lit(False).alias("listed"))
    events = events.unionByName(lists.select("id", "day", F.lit(True).alias("listed")), allowMissingColumns=True)
    so_far = Window.partitionBy("id").orderBy("day")
    known = events.withColumn("known", F.max("line").over(so_far)).where("listed")
    return known.select("day", "id", "known.batch", "known.vector_text")


def candidate_segments_at_list_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each inactive candidate's segment by what was known when its list was
    made; -1 if no usable line had landed by then."""
    lists = read_table(spark, data_dir, "inactive_users").select("day", F.col("device_id").alias("id")).distinct()
    known = known_lines(kept_lines(vector_lines(spark, data_dir), keep=("batch", "arrived_at")), lists)
    vectors = known.select("day", F.col("id").alias("device_id"), "batch", split_vector_text(F.col("vector_text")).alias("vector"))
    return label_points(vectors, saved_model(spark, data_dir), keep=["day", "device_id", "batch"]).drop("distance")


def periods(rows: DataFrame) -> DataFrame:
    """Joins successive ``rows (device_id, first_day, cluster_id, snapshots)``
    of a device that have the same cluster. ``last_day`` is the day before the
    next period, and null for the latest."""
    by_day = Window.partitionBy("device_id").orderBy("first_day")
    new = F.col("cluster_id") != F.coalesce(F.lag("cluster_id").over(by_day), F.lit(-1))
    numbered = rows.withColumn("_new", new.cast("int")).withColumn("_period", F.sum("_new").over(by_day))
    joined = numbered.groupBy("device_id", "_period", "cluster_id").agg(F.min("first_day").alias("first_day"), F.sum("snapshots").alias("snapshots"))
    last = shift_key(F.lead("first_day").over(by_day), DAY, "DAY", -1)
    return joined.select("device_id", "first_day", last.alias("last_day"), "cluster_id", "snapshots")


def segment_rows(snaps: DataFrame, model: CenterModel) -> DataFrame:
    """Usable ``snaps (device_id, day, vector)`` as periods of one snapshot."""
    labels = label_points(snaps, model, keep=["device_id", "day"]).where("cluster_id >= 0")
    return labels.select("device_id", F.col("day").alias("first_day"), "cluster_id", F.lit(1).cast("long").alias("snapshots"))


def segment_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each device's segment history as periods without gaps."""
    return periods(segment_rows(snapshots(spark, data_dir), saved_model(spark, data_dir)))


def with_new_days(earlier: DataFrame, snaps: DataFrame, model: CenterModel) -> DataFrame:
    """Periods brought up to date with snapshots of later days. Only the
    latest period of each device is looked at again."""
    latest = earlier.where("last_day IS NULL").drop("last_day")
    return earlier.where("last_day IS NOT NULL").unionByName(periods(latest.unionByName(segment_rows(snaps, model))))


def write_segment_periods(snaps: DataFrame, model: CenterModel, path: str, earlier_path: str | None = None) -> None:
    """Writes the periods of ``snaps``, or those at ``earlier_path`` brought up
    to date with ``snaps``, to a new table."""
    if earlier_path is None:
        found = periods(segment_rows(snaps, model))
    else:
        found = with_new_days(snaps.sparkSession.read.parquet(earlier_path), snaps, model)
    sinks.write_table(found, path)


def merged_spells(spells: DataFrame) -> DataFrame:
    """``device_id, start, stop`` (dates, both included) with spells of a
    device that overlap or touch joined to one."""
    before = Window.partitionBy("device_id").orderBy("start", "stop").rowsBetween(Window.unboundedPreceding, -1)
    running = Window.partitionBy("device_id").orderBy("start", "stop").rowsBetween(Window.unboundedPreceding, 0)
    apart = F.coalesce(F.col("start") > F.date_add(F.max("stop").over(before), 1), F.lit(True))
    numbered = spells.distinct().withColumn("_apart", apart.cast("int")).withColumn("_spell", F.sum("_apart").over(running))
    return numbered.groupBy("device_id", "_spell").agg(F.min("start").alias("start"), F.max("stop").alias("stop")).drop("_spell")


def inactive_days_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices, device-days and inactive device-days of each segment.

    Spells are joined first, so that a device that was listed very often
    meets its periods as a few intervals."""
    end = F.to_date(F.lit(read_table(spark, data_dir, "user_vectors").agg(F.max("day")).first()[0]), DAY)
    spans = segment_periods(spark, data_dir).select("device_id", "cluster_id", day_of("first_day").alias("first"), F.coalesce(day_of("last_day"), end).alias("last"))
    day, seen = day_of("day"), F.date_add(utc_date("last_active_at"), 1)
    listed = read_table(spark, data_dir, "inactive_users").select("device_id", F.when(seen <= day, seen).otherwise(day).alias("start"), day.alias("stop"))
    overlap = F.datediff(F.least("last", "stop"), F.greatest("first", "start")) + 1
    meets = [spans.device_id == F.col("s.device_id"), F.col("s.start") <= F.col("last"), F.col("s.stop") >= F.col("first")]
    inactive = spans.join(merged_spells(listed).alias("s"), meets).select(spans.device_id, "cluster_id", F.lit(0).alias("days"), overlap.alias("inactive"))
    days = spans.select("device_id", "cluster_id", (F.datediff("last", "first") + 1).alias("days"), F.lit(0).alias("inactive"))
    of_device = days.union(inactive).groupBy("cluster_id", "device_id").agg(F.sum("days").alias("days"), F.sum("inactive").alias("inactive"))
    return of_device.groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("devices"), F.sum("days").alias("device_days"), F.sum("inactive").alias("inactive_days")
    )


def missing_export_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of every export hour beside the mean of the same hour on the
    seven days before."""
    counts = ingest_records(vector_lines(spark, data_dir).select("line", "batch"), extra_keys=("batch",)).groupBy("batch").agg(F.count(F.lit(1)).alias("records"))
    ends = vector_lines(spark, data_dir).agg(F.min("batch").alias("low"), F.max("batch").alias("high"))
    hours = ends.select(F.explode(F.sequence(parse_key("low", HOUR), parse_key("high", HOUR), F.expr("INTERVAL 1 HOUR"))).alias("hour"))
    every = hours.select("hour", format_key("hour", HOUR).alias("batch")).join(counts, "batch", "left").withColumn("records", F.coalesce("records", F.lit(0)))
    week = Window.partitionBy(F.hour("hour")).orderBy("hour").rowsBetween(-7, -1)
    expected = every.withColumn("expected", F.avg("records").over(week))
    return expected.select("batch", F.col("records").cast("long").alias("records"), "expected", F.try_divide("records", "expected").alias("ratio"))


def carried_numbers(shared: list[tuple[int, int, int]], new_ids: list[int], old_ids: list[int]) -> dict[int, tuple[int, int]]:
    """``segment_no`` and shared records of each new cluster, from ``(old,
    new, records)``. Pairs with most records in common are matched first."""
    matched: dict[int, tuple[int, int]] = {}
    taken = set()
    for old, new, records in sorted(shared, key=lambda pair: (-pair[2], pair[1], pair[0])):
        if old not in taken and new not in matched:
            matched[new] = (old, records)
            taken.add(old)
    free = max(old_ids, default=-1) + 1
    for number, new in enumerate(sorted(set(new_ids) - matched.keys())):
        matched[new] = (free + number, 0)
    return matched


def carry_over_segment_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numbers for the new run's segments that keep those of the earlier run
    where segments live on. Only counts of cluster pairs reach the driver."""
    pairs = [tuple(r) for r in label_jobs.cluster_migration_matrix(spark, data_dir).where("old_cluster_id >= 0 AND new_cluster_id >= 0").collect()]
    old_ids, new_ids = ([int(i) for i in saved_model(spark, data_dir, run).ids] for run in (OLD_RUN, NEW_RUN))
    records: dict[int, int] = {}
    for _, new, n in pairs:
        records[new] = records.get(new, 0) + n
    numbers = carried_numbers(pairs, new_ids, old_ids)
    rows = [(i, numbers[i][0], records.get(i, 0), numbers[i][1]) for i in new_ids]
    return spark.createDataFrame(rows, "cluster_id INT, segment_no INT, records BIGINT, shared_records BIGINT")


def write_renumbered_centers(spark: SparkSession, data_dir: str, path: str) -> None:
    """The new run's centers as text lines, numbered ``segment_no + 1``."""
    numbers = carry_over_segment_numbers(spark, data_dir).select("cluster_id", "segment_no")
    centers = load_centers(read_table(spark, data_dir, "center_lines"), NEW_RUN).join(numbers, "cluster_id")
    sinks.write_center_text(centers.select(F.col("segment_no").alias("cluster_id"), "center"), path)


#: Logarithm of a summary's entries: estimates are off by about 1% of the union.
SUMMARY_SIZE = 13


def audience_summaries(lines: DataFrame, model: CenterModel) -> DataFrame:
    """``day, cluster_id, devices`` for ``lines (line, day)``: a theta sketch of
    each segment's distinct ids on each day. Sketches of tasks are merged."""
    labels = label_points(ingest_records(lines, extra_keys=("day",)), model, keep=["day", "id"]).where("cluster_id >= 0")
    # A sketch passes over empty strings, but an empty id is a device like others.
    return labels.groupBy("day", "cluster_id").agg(F.theta_sketch_agg(F.xxhash64("id"), SUMMARY_SIZE).alias("devices"))


def write_audience_summaries(lines: DataFrame, model: CenterModel, path: str) -> None:
    """Writes the summaries of the days in ``lines`` as partitions of their
    own; other days are neither read nor changed."""
    sinks.write_partition(audience_summaries(lines, model), path, "day")


def audience_overlaps(summaries: DataFrame) -> DataFrame:
    """Estimated devices on either and on both of two days, for each segment
    and pair of days, from the summaries alone."""
    first, second = (summaries.select("cluster_id", F.col("day").alias(f"day_{x}"), F.col("devices").alias(x)) for x in "ab")
    pairs = first.join(second, "cluster_id").where("day_a < day_b")
    return pairs.select(
        "cluster_id",
        "day_a",
        "day_b",
        F.theta_sketch_estimate(F.theta_union("a", "b", SUMMARY_SIZE)).alias("either_day"),
        F.theta_sketch_estimate(F.theta_intersection("a", "b")).alias("both_days"),
    )


def audience_overlap_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many devices each segment's audiences of two days share."""
    return audience_overlaps(audience_summaries(vector_lines(spark, data_dir).select("line", "day"), saved_model(spark, data_dir)))


# DuckDB statements over the views of the tables.
_TEXT_SQL = "list_transform(string_split(regexp_replace(vector_text, ',+$', ''), ','), lambda x: TRY_CAST(x AS DOUBLE))"
_LISTED_SQL = f"""(
    WITH {ingest_jobs.VECTOR_LINE_FIELDS_SQL},
    kept AS (
        SELECT DISTINCT c.id, c.vector_text, v.batch, v.arrived_at, {_TEXT_SQL} AS v
        FROM classified c JOIN vector_lines v ON c.line = v.line AND c.batch = v.batch WHERE c.reason IS NULL
    ),
    lists AS (SELECT DISTINCT day, device_id FROM inactive_users),
    ranked AS (
        SELECT l.day, l.device_id, k.batch, k.v,
               row_number() OVER (PARTITION BY l.day, l.device_id ORDER BY k.batch DESC, k.arrived_at DESC, k.vector_text) AS place
        FROM lists l JOIN kept k ON k.id = l.device_id AND k.arrived_at < strptime(l.day, '%Y%m%d') WHERE {label_jobs.usable_sql('v')}
    )
    SELECT l.day, l.device_id, r.batch, r.v
    FROM lists l LEFT JOIN ranked r ON l.day = r.day AND l.device_id = r.device_id AND r.place = 1
)"""
CANDIDATE_SEGMENTS_AT_LIST_TIME_SQL = (
    f"SELECT day, device_id, batch, cluster_id FROM {label_jobs.nearest_sql(_LISTED_SQL, 'day, device_id, batch', NEW_RUN)}"
)

SEGMENT_PERIODS_SQL = f"""
WITH labels AS (
    SELECT device_id, day, cluster_id, lag(cluster_id) OVER w AS before
    FROM {label_jobs.nearest_sql(label_jobs.SNAPSHOTS_SQL, "device_id, day", NEW_RUN)} WHERE cluster_id >= 0
    WINDOW w AS (PARTITION BY device_id ORDER BY day)
),
starts AS (
    SELECT device_id, day, cluster_id, lead(day) OVER (PARTITION BY device_id ORDER BY day) AS following
    FROM labels WHERE cluster_id IS DISTINCT FROM before
)
SELECT s.device_id, s.day AS first_day, strftime(strptime(following, '%Y%m%d') - INTERVAL 1 DAY, '%Y%m%d') AS last_day, s.cluster_id,
       count(*) AS snapshots
FROM starts s JOIN labels l ON l.device_id = s.device_id AND l.day >= s.day AND (following IS NULL OR l.day < following)
GROUP BY ALL
"""

INACTIVE_DAYS_BY_SEGMENT_SQL = f"""
WITH days AS (
    SELECT device_id, cluster_id, unnest(generate_series(
        strptime(first_day, '%Y%m%d'), strptime(coalesce(last_day, (SELECT max(day) FROM user_vectors)), '%Y%m%d'), INTERVAL 1 DAY)) AS day
    FROM ({SEGMENT_PERIODS_SQL})
),
inactive AS (
    SELECT DISTINCT device_id, unnest(generate_series(
        CASE WHEN CAST(last_active_at AS DATE) < strptime(day, '%Y%m%d') THEN CAST(last_active_at AS DATE) + INTERVAL 1 DAY
             ELSE strptime(day, '%Y%m%d') END, strptime(day, '%Y%m%d'), INTERVAL 1 DAY)) AS day
    FROM inactive_users
)
SELECT cluster_id, count(DISTINCT d.device_id) AS devices, count(*) AS device_days, count(i.day) AS inactive_days
FROM days d LEFT JOIN inactive i USING (device_id, day) GROUP BY cluster_id
"""

MISSING_EXPORT_HOURS_SQL = f"""
WITH {ingest_jobs.VECTOR_LINE_FIELDS_SQL},
counts AS (
    SELECT batch, count(*) AS n FROM (SELECT DISTINCT batch, id, vector_text FROM classified WHERE reason IS NULL) GROUP BY batch
),
hours AS (
    SELECT unnest(generate_series(strptime(min(batch), '%Y%m%d%H'), strptime(max(batch), '%Y%m%d%H'), INTERVAL 1 HOUR)) AS hour
    FROM vector_lines
),
every AS (SELECT hour, strftime(hour, '%Y%m%d%H') AS batch, coalesce(n, 0) AS records FROM hours LEFT JOIN counts ON strftime(hour, '%Y%m%d%H') = batch)
SELECT a.batch, a.records, avg(b.records) AS expected, a.records / nullif(avg(b.records), 0) AS ratio
FROM every a LEFT JOIN every b ON b.hour < a.hour AND b.hour >= a.hour - INTERVAL 7 DAY AND hour(b.hour) = hour(a.hour)
GROUP BY a.batch, a.records
"""
