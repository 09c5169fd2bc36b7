"""Data-quality audits of the raw drops, the lake and the serving table.

Each audit is a DataFrame-to-DataFrame function. Counting happens before any join,
so joins see one row per sensor, id or key rather than one row per log line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rigsight.functions.ids import read_bigint_id, read_int_id
from rigsight.functions.parsing import event_date, is_valid_event
from rigsight.operators.merge import key_match
from rigsight.schemas import KEY_COLUMNS, SERVING_COLUMNS

# Days of lookback of the daily refresh; a line dated this many days or more before
# its drop cannot reach silver through the refresh.
REFRESH_DAYS = 3


def drop_ingest_audit(parsed: DataFrame, refresh_days: int = REFRESH_DAYS) -> DataFrame:
    """Per drop: lines received, kept, rejected, and kept lines too late or ahead.

    ``parsed`` is parsed log lines with ``drop_date``. ``late`` counts kept lines
    dated ``refresh_days`` or more days before their drop; ``ahead`` counts kept
    lines dated after it.
    """
    kept = is_valid_event()
    lag = F.datediff(F.col("drop_date"), event_date())
    return parsed.groupBy("drop_date").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(kept).alias("kept"),
        F.count_if(~kept).alias("rejected"),
        F.count_if(kept & (lag >= refresh_days)).alias("late"),
        F.count_if(kept & (lag < 0)).alias("ahead"),
    )


def late_log_lines(parsed: DataFrame, refresh_days: int = REFRESH_DAYS) -> DataFrame:
    """Kept lines whose event day lies outside their drop's refresh window.

    ``days_late`` is the drop date minus the event date, negative for lines dated
    ahead of their drop.
    """
    lag = F.datediff(F.col("drop_date"), event_date())
    return parsed.where(is_valid_event() & ((lag >= refresh_days) | (lag < 0))).select(
        "line_id",
        "drop_date",
        event_date().alias("event_date"),
        lag.cast("int").alias("days_late"),
    )


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Lines that validation drops, with the reason: ``no_timestamp`` or ``no_sensor``."""
    return parsed.where(~is_valid_event()).select(
        "line_id",
        "drop_date",
        "value",
        F.when(F.col("timestamp").isNull(), F.lit("no_timestamp"))
        .otherwise(F.lit("no_sensor"))
        .alias("reason"),
    )


def line_pattern(line: Column) -> Column:
    """The format of a log line: its marks, with ``0`` for each number, ``a`` for each word and single blanks."""
    blank = r"[ \t\n\r]"
    line = F.regexp_replace(line, f"(?<={blank})[+-](?=[0-9])", "")
    line = F.regexp_replace(F.regexp_replace(line, "[0-9]+", "0"), r"\p{L}+", "a")
    return F.trim(F.regexp_replace(line, f"{blank}+", " "))


def rejected_line_patterns(rejected: DataFrame) -> DataFrame:
    """Rejected lines by reason and format, with how many there are, since when, and one of them.

    Formats that many lines share are the ones a parser should learn next. Lines are counted
    before they are shuffled, so a format that floods the log costs no more than others.
    """
    return rejected.groupBy("reason", line_pattern(F.col("value")).alias("pattern")).agg(
        F.count("*").alias("lines"),
        F.min("drop_date").alias("first_drop"),
        F.max("drop_date").alias("last_drop"),
        F.min("value").alias("example"),
    )


def orphan_log_sensors(events: DataFrame, links: DataFrame) -> DataFrame:
    """Sensors of kept lines that no sensor-list row carries.

    ``events`` are kept lines (``sensor_id``, ``timestamp``); ``links`` are raw
    sensor-list rows with the id still as text. Lines are counted per sensor first,
    so the anti join sees one row per sensor.
    """
    per_sensor = events.groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
    )
    listed = links.select(read_int_id("sensor_id").alias("sensor_id")).where(
        F.col("sensor_id").isNotNull()
    ).distinct()
    return per_sensor.join(listed, "sensor_id", "left_anti").select(
        "sensor_id", "lines", "first_seen", "last_seen"
    )


def sensor_owner_conflicts(links: DataFrame) -> DataFrame:
    """Sensors listed under two or more owner texts, one row per (sensor, owner text).

    Owner texts compare exactly, NULL as one value. ``first_drop`` and ``last_drop``
    bound the drops on which that pairing appears.
    """
    pairs = (
        links.select("drop_date", read_int_id("sensor_id").alias("sensor_id"), "equipment_id")
        .where(F.col("sensor_id").isNotNull())
        .groupBy("sensor_id", "equipment_id")
        .agg(F.min("drop_date").alias("first_drop"), F.max("drop_date").alias("last_drop"))
    )
    conflicted = pairs.groupBy("sensor_id").agg(F.count(F.lit(1)).alias("_owners")).where(
        "_owners >= 2"
    )
    return pairs.join(conflicted.select("sensor_id"), "sensor_id", "left_semi").select(
        "sensor_id", "equipment_id", "first_drop", "last_drop"
    )


def sensor_fanout(links: DataFrame, register: DataFrame) -> DataFrame:
    """Sensors whose events the enrichment multiplies, with ``variants`` per event.

    ``links`` are distinct bronze sensor rows and ``register`` distinct register
    rows. A sensor's variants are its link rows, each paired with every matching
    register row or once with none.
    """
    entries = register.select(F.col("equipment_id").alias("_register_id"), "group_name", "name")
    paired = links.where(F.col("sensor_id").isNotNull()).join(
        entries, read_bigint_id(F.col("equipment_id")) == F.col("_register_id"), "left"
    )
    return (
        paired.groupBy("sensor_id")
        .agg(F.count(F.lit(1)).cast("int").alias("variants"))
        .where("variants >= 2")
    )


def equipment_versions(register_rows: DataFrame) -> DataFrame:
    """Every version of equipment whose register entry changed between drops.

    A version is a distinct ``(equipment_id, group_name, name)``, compared exactly
    with NULL as one value. ``drops`` counts the distinct drops carrying it.
    """
    versions = (
        register_rows.where(F.col("equipment_id").isNotNull())
        .groupBy("equipment_id", "group_name", "name")
        .agg(
            F.min("drop_date").alias("first_drop"),
            F.max("drop_date").alias("last_drop"),
            F.count_distinct("drop_date").cast("int").alias("drops"),
        )
    )
    changed = versions.groupBy("equipment_id").agg(F.count(F.lit(1)).alias("_versions")).where(
        "_versions >= 2"
    )
    return versions.join(changed.select("equipment_id"), "equipment_id", "left_semi")


def idle_equipment(register_rows: DataFrame, fact: DataFrame) -> DataFrame:
    """Registered equipment with no failure rows, named as its latest drop gives it.

    A failure row belongs to an asset when its ``equipment_id`` text reads as that
    number. When the latest drop carries several elements for one id, the greatest
    ``(group_name, name)`` is shown.
    """
    latest = (
        register_rows.where(F.col("equipment_id").isNotNull())
        .groupBy("equipment_id")
        .agg(F.max(F.struct("drop_date", "group_name", "name")).alias("_latest"))
        .select("equipment_id", "_latest.group_name", "_latest.name")
    )
    failing = (
        fact.select(read_bigint_id("equipment_id").alias("equipment_id"))
        .where(F.col("equipment_id").isNotNull())
        .distinct()
    )
    return latest.join(failing, "equipment_id", "left_anti")


def quarantine_sensor_links(links: DataFrame, register_rows: DataFrame) -> DataFrame:
    """Sensor-list rows that cannot link a sensor to registered equipment, with the problem.

    ``bad_sensor_id`` when the sensor id does not read as a number; otherwise
    ``unknown_equipment`` when the owner text is NULL, not a number, or a number no
    register row carries. The raw values are returned unchanged.
    """
    known = (
        register_rows.select(F.col("equipment_id").alias("_known_id"))
        .where(F.col("_known_id").isNotNull())
        .distinct()
    )
    owner = read_bigint_id("equipment_id")
    checked = links.join(known, owner == F.col("_known_id"), "left")
    problem = (
        F.when(read_int_id("sensor_id").isNull(), F.lit("bad_sensor_id"))
        .when(F.col("_known_id").isNull(), F.lit("unknown_equipment"))
    )
    return checked.select(
        "drop_date", "sensor_id", "equipment_id", problem.alias("problem")
    ).where(F.col("problem").isNotNull())


def serving_duplicate_keys(fact: DataFrame) -> DataFrame:
    """Keys held by two or more rows: ``row_count`` rows, ``distinct_rows`` distinct rows.

    Rows are first counted per distinct whole row (NULLs equal), then per key, so
    no distinct aggregate is needed.
    """
    whole = fact.groupBy(*SERVING_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    return (
        whole.groupBy(*KEY_COLUMNS)
        .agg(
            F.sum("_copies").cast("bigint").alias("row_count"),
            F.count(F.lit(1)).alias("distinct_rows"),
        )
        .where("row_count >= 2")
    )


def reconcile(serving: DataFrame, silver: DataFrame) -> DataFrame:
    """Per UTC event day, whole-row multiset differences between serving and silver.

    Both sides are tagged and counted per distinct whole row in one aggregation
    (NULLs equal), so no join is needed. ``missing`` counts silver rows without a
    serving copy, ``extra`` serving rows without a silver copy.
    """
    tagged = serving.select(*SERVING_COLUMNS, F.lit(1).alias("_s"), F.lit(0).alias("_v")).unionByName(
        silver.select(*SERVING_COLUMNS, F.lit(0).alias("_s"), F.lit(1).alias("_v"))
    )
    per_row = tagged.groupBy(*SERVING_COLUMNS).agg(
        F.sum("_s").alias("_s"), F.sum("_v").alias("_v")
    )
    return per_row.groupBy(event_date().alias("event_date")).agg(
        F.sum("_s").cast("bigint").alias("serving_rows"),
        F.sum("_v").cast("bigint").alias("silver_rows"),
        F.sum(F.greatest(F.col("_v") - F.col("_s"), F.lit(0))).cast("bigint").alias("missing"),
        F.sum(F.greatest(F.col("_s") - F.col("_v"), F.lit(0))).cast("bigint").alias("extra"),
    )


def upsert_key_changes(target: DataFrame, changes: DataFrame) -> DataFrame:
    """For each change-set key: ``replaced_rows`` target rows with that key, and a status.

    Target rows are counted per key before the join, and only target rows within the
    change set's time span are read, since a key includes its timestamp.
    """
    lo, hi = changes.agg(
        F.min(F.unix_micros("timestamp")), F.max(F.unix_micros("timestamp"))
    ).first()
    if lo is None:
        in_span = target.limit(0)
    else:
        in_span = target.where(
            F.col("timestamp").between(F.timestamp_micros(F.lit(lo)), F.timestamp_micros(F.lit(hi)))
        )
    per_key = in_span.groupBy(*KEY_COLUMNS).agg(F.count(F.lit(1)).alias("_rows")).select(
        *[F.col(k).alias("_ck_" + k) for k in KEY_COLUMNS], "_rows"
    )
    keys = changes.select(*KEY_COLUMNS).distinct()
    joined = keys.join(per_key, key_match(KEY_COLUMNS, "_ck_", True), "left")
    replaced = F.coalesce(F.col("_rows"), F.lit(0)).cast("bigint")
    return joined.select(
        *KEY_COLUMNS,
        F.when(replaced == 0, F.lit("new")).otherwise(F.lit("replaced")).alias("status"),
        replaced.alias("replaced_rows"),
    )
