"""Expected-result SQL for the jobs in ``jobs``, written for DuckDB over the same tables.

Each constant is one self-contained query over the landed tables (``log_lines``,
``sensor_links``, ``equipment_drops``, ``failure_events``) that states what the job
of the same purpose returns, without Spark. Tests run them against the jobs. They
are built from shared pieces (parsing, id reading, enrichment) so each rule is
stated once; the log is parsed here without Spark's datetime patterns.

Timestamps come out as ``TIMESTAMPTZ`` (UTC instants), as Spark's ``TIMESTAMP``
is. Date parts are taken from UTC wall-clock times.
"""

# An id written as text read as a number: trimmed, a decimal fraction dropped.
_ID_DIGITS = r"NULLIF(regexp_extract({col}, '^\s*([+-]?\d+)(\.\d*)?\s*$', 1), '')"


def _read_int(col: str) -> str:
    return f"TRY_CAST({_ID_DIGITS.format(col=col)} AS INTEGER)"


def _read_bigint(col: str) -> str:
    return f"TRY_CAST({_ID_DIGITS.format(col=col)} AS BIGINT)"


_STANDARD_TIME = r"""
    CASE
      WHEN regexp_full_match(tt, '\d{4}-\d{2}-\d{2}') THEN try_strptime(tt, '%Y-%m-%d')
      WHEN regexp_full_match(tt, '\d{4}-\d{2}-\d{2} \d{1,2}:\d{1,2}:\d{1,2}')
        THEN try_strptime(tt, '%Y-%m-%d %H:%M:%S')
    END"""

_EXTRA_TIME = r"""
    COALESCE(
      {standard},
      CASE
        WHEN regexp_full_match(tt, '\d{4}/\d{2}/\d{2}') THEN try_strptime(tt, '%Y/%m/%d')
        WHEN regexp_full_match(tt, '\d{4}/\d{2}/\d{2} \d{1,2}:\d{1,2}:\d{1,2}')
          THEN try_strptime(tt, '%Y/%m/%d %H:%M:%S')
        WHEN regexp_full_match(tt, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}')
          THEN try_strptime(tt, '%Y-%m-%dT%H:%M:%S')
      END)""".replace("{standard}", _STANDARD_TIME)


def _parsed(time_expr: str = _STANDARD_TIME) -> str:
    """Every log line parsed; ``ts`` is the UTC wall-clock time, ``timestamp`` the instant."""
    return rf"""
parsed AS (
  SELECT line_id, drop_date, value, ts, timezone('UTC', ts) AS timestamp,
         sensor_id, temperature, vibration
  FROM (
    SELECT line_id, drop_date, value,
      {time_expr} AS ts,
      TRY_CAST(NULLIF(regexp_extract(value, 'sensor\[(\d+)\]', 1), '') AS INTEGER) AS sensor_id,
      TRY_CAST(NULLIF(regexp_extract(value, 'temperature\s+([0-9.]+)', 1), '') AS FLOAT)
        AS temperature,
      TRY_CAST(NULLIF(regexp_extract(value, 'vibration\s+([-0-9.]+)', 1), '') AS FLOAT)
        AS vibration
    FROM (SELECT *, regexp_extract(value, '\[([^\]]*)\]', 1) AS tt FROM log_lines) AS l
  ) AS p
)"""


_KEPT = """
kept AS (SELECT * FROM parsed WHERE ts IS NOT NULL AND sensor_id IS NOT NULL)"""

_RUN_DATE = """
run AS (SELECT max(drop_date) AS run_date FROM log_lines)"""

_BRONZE_COLUMNS = """timestamp, sensor_id, temperature, vibration,
       CAST(year(ts) AS INTEGER) AS year, CAST(month(ts) AS INTEGER) AS month,
       CAST(day(ts) AS INTEGER) AS day"""

_DIMENSIONS = f"""
links AS (
  SELECT DISTINCT equipment_id, {_read_int('sensor_id')} AS sensor_id FROM sensor_links),
register AS (
  SELECT DISTINCT equipment_id, group_name, name FROM equipment_drops)"""


def _enriched(events: str) -> str:
    """``events`` (with ``ts``) joined to owners and register entries."""
    return f"""
  SELECT l.equipment_id, e.sensor_id, e.timestamp, e.temperature, e.vibration,
         r.group_name, r.name, e.ts
  FROM {events} AS e
  LEFT JOIN links AS l ON l.sensor_id = e.sensor_id
  LEFT JOIN register AS r ON r.equipment_id = {_read_bigint('l.equipment_id')}"""


_SILVER_FULL = f"""
events AS (SELECT DISTINCT timestamp, sensor_id, temperature, vibration, ts FROM kept),
silver AS ({_enriched('events')})"""


def _change_set(days: int) -> str:
    """One row per key over the lookback window ending on the run date."""
    return f"""
window_events AS (
  SELECT k.* FROM kept AS k, run
  WHERE CAST(k.ts AS DATE) BETWEEN run.run_date - INTERVAL {days - 1} DAY AND run.run_date),
{_one_row_per_key('window_events')}"""


def _one_row_per_key(events: str) -> str:
    return f"""
window_rows AS ({_enriched(events)}),
change_set AS (
  SELECT equipment_id, sensor_id, timestamp, temperature, vibration, group_name, name, ts
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY equipment_id, sensor_id, timestamp
      ORDER BY temperature ASC NULLS LAST, vibration ASC NULLS LAST,
               group_name ASC NULLS LAST, name ASC NULLS LAST) AS pick
    FROM window_rows) AS w
  WHERE pick = 1)"""


_SERVING_COLUMNS = "equipment_id, sensor_id, timestamp, temperature, vibration, group_name, name"


def _upserted(null_safe: bool) -> str:
    eq = "IS NOT DISTINCT FROM" if null_safe else "="
    return f"""
upserted AS (
  SELECT {_SERVING_COLUMNS} FROM failure_events AS f
  WHERE NOT EXISTS (
    SELECT 1 FROM change_set AS c
    WHERE f.equipment_id {eq} c.equipment_id AND f.sensor_id {eq} c.sensor_id
      AND f.timestamp {eq} c.timestamp)
  UNION ALL
  SELECT {_SERVING_COLUMNS} FROM change_set)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes)


def _group_stats(source: str, integer_avg: bool = False) -> str:
    average = (
        "CAST(sum(failures) // count(*) AS BIGINT)" if integer_avg else "CAST(avg(failures) AS DOUBLE)"
    )
    return f"""
SELECT group_name, CAST(sum(failures) AS BIGINT) AS total_failures,
       {average} AS avg_failures_per_equipment
FROM (SELECT group_name, equipment_id, count(*) AS failures FROM {source}
      GROUP BY group_name, equipment_id) AS pairs
GROUP BY group_name
ORDER BY total_failures ASC, group_name ASC NULLS LAST"""


def _sensor_ranking(source: str) -> str:
    return f"""
SELECT group_name, name, sensor_id, count(*) AS failure_count,
       CAST(rank() OVER (PARTITION BY name ORDER BY count(*) DESC) AS INTEGER) AS sensor_rank
FROM {source}
GROUP BY group_name, name, sensor_id"""


def _top_equipment(source: str, k: int) -> str:
    return f"""
SELECT equipment_id, count(*) AS failure_count FROM {source}
GROUP BY equipment_id
ORDER BY failure_count DESC, equipment_id ASC NULLS LAST
LIMIT {k}"""


PARSED_LOG_LINES = _with(_parsed()) + """
SELECT line_id, drop_date, timestamp, sensor_id, temperature, vibration FROM parsed"""

RUN_DATE_BRONZE_FAILURES = _with(_parsed(), _KEPT, _RUN_DATE) + f"""
SELECT {_BRONZE_COLUMNS} FROM kept, run WHERE kept.drop_date = run.run_date"""

RUN_DATE_BRONZE_FAILURES_EXTRA_FORMATS = _with(_parsed(_EXTRA_TIME), _KEPT, _RUN_DATE) + f"""
SELECT {_BRONZE_COLUMNS} FROM kept, run WHERE kept.drop_date = run.run_date"""

ALL_BRONZE_FAILURES = _with(_parsed(), _KEPT) + f"""
SELECT {_BRONZE_COLUMNS} FROM kept"""

REJECTED_LOG_LINES = _with(_parsed()) + """
SELECT line_id, drop_date, value,
       CASE WHEN ts IS NULL THEN 'no_timestamp' ELSE 'no_sensor' END AS reason
FROM parsed WHERE ts IS NULL OR sensor_id IS NULL"""

DROP_INGEST_COUNTS = _with(_parsed()) + """
SELECT drop_date, count(*) AS lines,
       count(*) FILTER (WHERE ts IS NOT NULL AND sensor_id IS NOT NULL) AS kept,
       count(*) FILTER (WHERE ts IS NULL OR sensor_id IS NULL) AS rejected,
       count(*) FILTER (WHERE ts IS NOT NULL AND sensor_id IS NOT NULL
                          AND drop_date - CAST(ts AS DATE) >= 3) AS late,
       count(*) FILTER (WHERE ts IS NOT NULL AND sensor_id IS NOT NULL
                          AND CAST(ts AS DATE) > drop_date) AS ahead
FROM parsed GROUP BY drop_date"""

LINES_OUTSIDE_REFRESH_WINDOW = _with(_parsed(), _KEPT) + """
SELECT line_id, drop_date, CAST(ts AS DATE) AS event_date,
       CAST(drop_date - CAST(ts AS DATE) AS INTEGER) AS days_late
FROM kept
WHERE drop_date - CAST(ts AS DATE) >= 3 OR CAST(ts AS DATE) > drop_date"""

RUN_DATE_BRONZE_SENSORS = _with(_RUN_DATE) + f"""
SELECT equipment_id, {_read_int('sensor_id')} AS sensor_id
FROM sensor_links, run WHERE drop_date = run.run_date"""

ALL_BRONZE_SENSORS = f"""
SELECT equipment_id, {_read_int('sensor_id')} AS sensor_id FROM sensor_links"""

RUN_DATE_BRONZE_EQUIPMENT = _with(_RUN_DATE) + """
SELECT equipment_id, group_name, name FROM equipment_drops, run WHERE drop_date = run.run_date"""

SERVING_ROW_COUNT = """
SELECT count(*) AS total_failures FROM failure_events"""

SERVING_TOP_EQUIPMENT = _top_equipment("failure_events", 1)

SERVING_TOP_TEN_EQUIPMENT = _top_equipment("failure_events", 10)

SERVING_GROUP_STATS = _group_stats("failure_events")

SERVING_GROUP_STATS_INTEGER_AVG = _group_stats("failure_events", integer_avg=True)

SERVING_SENSOR_RANKING = _sensor_ranking("failure_events")

SERVING_COUNTS_BY_EQUIPMENT = """
SELECT equipment_id, count(*) AS failure_count FROM failure_events GROUP BY equipment_id"""

SERVING_COUNTS_BY_GROUP_EQUIPMENT = """
SELECT group_name, equipment_id, count(*) AS failure_count FROM failure_events
GROUP BY group_name, equipment_id"""

SERVING_COUNTS_BY_GROUP_NAME_SENSOR = """
SELECT group_name, name, sensor_id, count(*) AS failure_count FROM failure_events
GROUP BY group_name, name, sensor_id"""

SERVING_REPEATED_KEYS = f"""
SELECT equipment_id, sensor_id, timestamp, CAST(sum(copies) AS BIGINT) AS row_count,
       count(*) AS distinct_rows
FROM (SELECT {_SERVING_COLUMNS}, count(*) AS copies FROM failure_events
      GROUP BY ALL) AS whole
GROUP BY equipment_id, sensor_id, timestamp
HAVING sum(copies) >= 2"""

IDLE_REGISTERED_EQUIPMENT = f"""
WITH latest AS (
  SELECT equipment_id, group_name, name FROM (
    SELECT *, row_number() OVER (
      PARTITION BY equipment_id
      ORDER BY drop_date DESC, group_name DESC NULLS LAST, name DESC NULLS LAST) AS pick
    FROM equipment_drops WHERE equipment_id IS NOT NULL) AS r
  WHERE pick = 1),
failing AS (
  SELECT DISTINCT {_read_bigint('equipment_id')} AS equipment_id FROM failure_events)
SELECT equipment_id, group_name, name FROM latest
WHERE equipment_id NOT IN (SELECT equipment_id FROM failing WHERE equipment_id IS NOT NULL)"""

REGISTER_VERSIONS = """
WITH versions AS (
  SELECT equipment_id, group_name, name, min(drop_date) AS first_drop,
         max(drop_date) AS last_drop, CAST(count(DISTINCT drop_date) AS INTEGER) AS drops
  FROM equipment_drops WHERE equipment_id IS NOT NULL
  GROUP BY equipment_id, group_name, name)
SELECT * FROM versions
WHERE equipment_id IN (SELECT equipment_id FROM versions GROUP BY equipment_id HAVING count(*) >= 2)"""

SENSOR_OWNER_CONFLICTS = f"""
WITH pairs AS (
  SELECT {_read_int('sensor_id')} AS sensor_id, equipment_id,
         min(drop_date) AS first_drop, max(drop_date) AS last_drop
  FROM sensor_links WHERE {_read_int('sensor_id')} IS NOT NULL
  GROUP BY ALL)
SELECT * FROM pairs
WHERE sensor_id IN (SELECT sensor_id FROM pairs GROUP BY sensor_id HAVING count(*) >= 2)"""

UNLINKABLE_SENSOR_ROWS = f"""
WITH known AS (
  SELECT DISTINCT equipment_id FROM equipment_drops WHERE equipment_id IS NOT NULL)
SELECT drop_date, sensor_id, equipment_id,
  CASE WHEN {_read_int('sensor_id')} IS NULL THEN 'bad_sensor_id'
       ELSE 'unknown_equipment' END AS problem
FROM sensor_links
WHERE {_read_int('sensor_id')} IS NULL
   OR {_read_bigint('equipment_id')} IS NULL
   OR {_read_bigint('equipment_id')} NOT IN (SELECT equipment_id FROM known)"""

UNLISTED_LOG_SENSORS = _with(_parsed(), _KEPT) + f"""
SELECT sensor_id, count(*) AS lines, min(timestamp) AS first_seen, max(timestamp) AS last_seen
FROM kept
WHERE sensor_id NOT IN (
  SELECT {_read_int('sensor_id')} FROM sensor_links WHERE {_read_int('sensor_id')} IS NOT NULL)
GROUP BY sensor_id"""

SENSOR_ENRICHMENT_FANOUT = _with(_DIMENSIONS) + f"""
SELECT l.sensor_id, CAST(count(*) AS INTEGER) AS variants
FROM links AS l
LEFT JOIN register AS r ON r.equipment_id = {_read_bigint('l.equipment_id')}
WHERE l.sensor_id IS NOT NULL
GROUP BY l.sensor_id
HAVING count(*) >= 2"""

FULL_SILVER = _with(_parsed(), _KEPT, _DIMENSIONS, _SILVER_FULL) + f"""
SELECT {_SERVING_COLUMNS}, CAST(year(ts) AS INTEGER) AS year,
       CAST(month(ts) AS INTEGER) AS month, CAST(day(ts) AS INTEGER) AS day
FROM silver"""

FULL_SILVER_SERVING_COLUMNS = _with(_parsed(), _KEPT, _DIMENSIONS, _SILVER_FULL) + f"""
SELECT {_SERVING_COLUMNS} FROM silver"""

THREE_DAY_CHANGE_SET = _with(_parsed(), _KEPT, _RUN_DATE, _DIMENSIONS, _change_set(3)) + f"""
SELECT {_SERVING_COLUMNS} FROM change_set"""

TEN_DAY_CHANGE_SET = _with(_parsed(), _KEPT, _RUN_DATE, _DIMENSIONS, _change_set(10)) + f"""
SELECT {_SERVING_COLUMNS} FROM change_set"""

SILVER_AFTER_TWO_RUNS = _with(
    _parsed(),
    _KEPT,
    _RUN_DATE,
    _DIMENSIONS,
    _change_set(3),
    f"""
first_kept AS (SELECT k.* FROM kept AS k, run WHERE k.drop_date < run.run_date),
first_links AS (
  SELECT DISTINCT equipment_id, {_read_int('sensor_id')} AS sensor_id
  FROM sensor_links, run WHERE drop_date < run.run_date),
first_register AS (
  SELECT DISTINCT equipment_id, group_name, name FROM equipment_drops, run
  WHERE drop_date < run.run_date),
first_events AS (
  SELECT DISTINCT timestamp, sensor_id, temperature, vibration, ts FROM first_kept),
first_silver AS (
  SELECT l.equipment_id, e.sensor_id, e.timestamp, e.temperature, e.vibration,
         r.group_name, r.name, e.ts
  FROM first_events AS e
  LEFT JOIN first_links AS l ON l.sensor_id = e.sensor_id
  LEFT JOIN first_register AS r ON r.equipment_id = {_read_bigint('l.equipment_id')}),
after AS (
  SELECT * FROM first_silver
  WHERE CAST(ts AS DATE) NOT IN (SELECT DISTINCT CAST(ts AS DATE) FROM change_set)
  UNION ALL
  SELECT * FROM change_set)""",
) + f"""
SELECT {_SERVING_COLUMNS}, CAST(year(ts) AS INTEGER) AS year,
       CAST(month(ts) AS INTEGER) AS month, CAST(day(ts) AS INTEGER) AS day
FROM after"""

FULL_SILVER_ROW_COUNT = _with(_parsed(), _KEPT, _DIMENSIONS, _SILVER_FULL) + """
SELECT count(*) AS total_failures FROM silver"""

FULL_SILVER_TOP_EQUIPMENT = _with(_parsed(), _KEPT, _DIMENSIONS, _SILVER_FULL) + _top_equipment(
    "silver", 1
)

FULL_SILVER_SENSOR_RANKING = _with(_parsed(), _KEPT, _DIMENSIONS, _SILVER_FULL) + _sensor_ranking(
    "silver"
)

FULL_SILVER_COUNTS_BY_EQUIPMENT = _with(_parsed(), _KEPT, _DIMENSIONS, _SILVER_FULL) + """
SELECT equipment_id, count(*) AS failure_count FROM silver GROUP BY equipment_id"""

SERVING_VERSUS_FULL_SILVER = _with(_parsed(), _KEPT, _DIMENSIONS, _SILVER_FULL) + f"""
, tagged AS (
  SELECT {_SERVING_COLUMNS}, 1 AS s, 0 AS v FROM failure_events
  UNION ALL
  SELECT {_SERVING_COLUMNS}, 0 AS s, 1 AS v FROM silver),
per_row AS (
  SELECT {_SERVING_COLUMNS}, sum(s) AS s, sum(v) AS v FROM tagged GROUP BY ALL)
SELECT CAST(timezone('UTC', timestamp) AS DATE) AS event_date,
       CAST(sum(s) AS BIGINT) AS serving_rows, CAST(sum(v) AS BIGINT) AS silver_rows,
       CAST(sum(greatest(v - s, 0)) AS BIGINT) AS missing,
       CAST(sum(greatest(s - v, 0)) AS BIGINT) AS extra
FROM per_row GROUP BY 1"""

CHANGE_SET_KEY_STATUS = _with(_parsed(), _KEPT, _RUN_DATE, _DIMENSIONS, _change_set(3)) + """
, per_key AS (
  SELECT equipment_id, sensor_id, timestamp, count(*) AS n FROM failure_events GROUP BY ALL)
SELECT c.equipment_id, c.sensor_id, c.timestamp,
       CASE WHEN coalesce(p.n, 0) = 0 THEN 'new' ELSE 'replaced' END AS status,
       CAST(coalesce(p.n, 0) AS BIGINT) AS replaced_rows
FROM change_set AS c
LEFT JOIN per_key AS p
  ON c.equipment_id IS NOT DISTINCT FROM p.equipment_id AND c.sensor_id = p.sensor_id
 AND c.timestamp = p.timestamp"""

SERVING_AFTER_UPSERT = _with(
    _parsed(), _KEPT, _RUN_DATE, _DIMENSIONS, _change_set(3), _upserted(True)
) + """
SELECT * FROM upserted"""

SERVING_AFTER_LITERAL_UPSERT = _with(
    _parsed(), _KEPT, _RUN_DATE, _DIMENSIONS, _change_set(3), _upserted(False)
) + """
SELECT * FROM upserted"""

SERVING_AFTER_LATE_LINES = _with(
    _parsed(),
    _KEPT,
    _DIMENSIONS,
    "late_events AS (SELECT * FROM kept WHERE CAST(ts AS DATE) <= drop_date - INTERVAL 3 DAY)",
    _one_row_per_key("late_events"),
    _upserted(True),
) + """
SELECT * FROM upserted"""

GROUP_STATS_AFTER_UPSERT = _with(
    _parsed(), _KEPT, _RUN_DATE, _DIMENSIONS, _change_set(3), _upserted(True)
) + _group_stats("upserted")

SENSOR_RANKING_AFTER_UPSERT = _with(
    _parsed(), _KEPT, _RUN_DATE, _DIMENSIONS, _change_set(3), _upserted(True)
) + _sensor_ranking("upserted")

SERVING_ROWS = f"""
SELECT {_SERVING_COLUMNS} FROM failure_events"""

SERVING_ONE_ROW_PER_KEY = f"""
SELECT {_SERVING_COLUMNS} FROM (
  SELECT *, row_number() OVER (
    PARTITION BY equipment_id, sensor_id, timestamp
    ORDER BY temperature ASC NULLS LAST, vibration ASC NULLS LAST,
             group_name ASC NULLS LAST, name ASC NULLS LAST) AS pick
  FROM failure_events) AS f
WHERE pick = 1"""

SERVING_FAILURE_INTERVALS = """
SELECT equipment_id, count(*) AS failures, min(timestamp) AS first_failure,
       max(timestamp) AS last_failure,
       CAST(CASE WHEN count(*) > 1
            THEN (epoch_us(max(timestamp)) - epoch_us(min(timestamp))) / 3600000000.0
                 / (count(*) - 1) END AS DOUBLE) AS mean_hours_between_failures
FROM failure_events GROUP BY equipment_id"""

SERVING_DAILY_GROUP_TREND = """
SELECT CAST(timezone('UTC', timestamp) AS DATE) AS event_date, group_name,
       count(*) AS failures, count(DISTINCT equipment_id) AS equipment
FROM failure_events GROUP BY 1, 2"""

SENSOR_READING_PEAKS = """
WITH peaks AS (
  SELECT sensor_id, count(*) AS failures, max(temperature) AS max_temperature,
         max(vibration) AS max_vibration
  FROM failure_events GROUP BY sensor_id)
SELECT p.sensor_id, p.failures, p.max_temperature,
       (SELECT min(f.timestamp) FROM failure_events AS f
        WHERE f.sensor_id = p.sensor_id AND f.temperature = p.max_temperature) AS max_temperature_at,
       p.max_vibration,
       (SELECT min(f.timestamp) FROM failure_events AS f
        WHERE f.sensor_id = p.sensor_id AND f.vibration = p.max_vibration) AS max_vibration_at
FROM peaks AS p"""

EQUIPMENT_LONGEST_FAILURE_RUNS = """
WITH days AS (
  SELECT DISTINCT equipment_id, CAST(timezone('UTC', timestamp) AS DATE) AS day
  FROM failure_events),
islands AS (
  SELECT equipment_id, day,
         day - CAST(row_number() OVER (PARTITION BY equipment_id ORDER BY day) AS INTEGER) AS run
  FROM days),
runs AS (
  SELECT equipment_id, run, count(*) AS length, min(day) AS run_start, max(day) AS run_end
  FROM islands GROUP BY equipment_id, run),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY equipment_id ORDER BY length DESC, run_start) AS pick,
         sum(length) OVER (PARTITION BY equipment_id) AS total
  FROM runs)
SELECT equipment_id, CAST(total AS BIGINT) AS failure_days, CAST(length AS INTEGER) AS longest_streak,
       run_start AS streak_start, run_end AS streak_end
FROM ranked WHERE pick = 1"""

WEEKLY_GROUP_SHARE = """
WITH per_group AS (
  SELECT CAST(date_trunc('week', timezone('UTC', timestamp)) AS DATE) AS week_start, group_name,
         count(*) AS failures
  FROM failure_events GROUP BY 1, 2)
SELECT week_start, group_name, failures,
       CAST(failures / sum(failures) OVER (PARTITION BY week_start) AS DOUBLE) AS share
FROM per_group"""

SENSOR_REPEAT_ALARMS = """
SELECT sensor_id, count(*) AS failures,
       count(*) FILTER (WHERE failed_at - before <= INTERVAL 24 HOUR) AS recurrences
FROM (
    SELECT sensor_id, "timestamp" AS failed_at,
           lag("timestamp") OVER (PARTITION BY sensor_id ORDER BY "timestamp") AS before
    FROM (SELECT DISTINCT sensor_id, "timestamp" FROM failure_events)
)
GROUP BY sensor_id
"""

FAILURES_AS_OF_EVENT = _with(_parsed(), _KEPT) + f"""
, events AS (
  SELECT DISTINCT timestamp, sensor_id, temperature, vibration, CAST(ts AS DATE) AS day FROM kept),
links AS (
  SELECT DISTINCT drop_date, {_read_int('sensor_id')} AS sensor_id, equipment_id FROM sensor_links),
link_drops AS (
  SELECT sensor_id, day, coalesce(max(drop_date) FILTER (WHERE drop_date <= day), min(drop_date)) AS chosen
  FROM (SELECT DISTINCT sensor_id, day FROM events) AS d JOIN links USING (sensor_id)
  GROUP BY sensor_id, day),
owned AS (
  SELECT e.*, l.equipment_id, {_read_bigint('l.equipment_id')} AS number
  FROM events AS e
  LEFT JOIN link_drops AS c ON c.sensor_id = e.sensor_id AND c.day = e.day
  LEFT JOIN links AS l ON l.sensor_id = e.sensor_id AND l.drop_date = c.chosen),
register AS (SELECT DISTINCT drop_date, equipment_id AS number, group_name, name FROM equipment_drops),
register_drops AS (
  SELECT number, day, coalesce(max(drop_date) FILTER (WHERE drop_date <= day), min(drop_date)) AS chosen
  FROM (SELECT DISTINCT number, day FROM owned) AS d JOIN register USING (number)
  GROUP BY number, day)
SELECT o.equipment_id, o.sensor_id, o.timestamp, o.temperature, o.vibration, r.group_name, r.name
FROM owned AS o
LEFT JOIN register_drops AS c ON c.number = o.number AND c.day = o.day
LEFT JOIN register AS r ON r.number = o.number AND r.drop_date = c.chosen"""

DAILY_COUNTS_AFTER_UPSERT = _with(
    _parsed(), _KEPT, _RUN_DATE, _DIMENSIONS, _change_set(3), _upserted(True)
) + """
SELECT CAST(timezone('UTC', timestamp) AS DATE) AS event_date, equipment_id, sensor_id,
       count(*) AS failure_count
FROM upserted GROUP BY ALL"""

SERVING_WITH_LATE_OWNERS = _with(_parsed(), _KEPT, _DIMENSIONS, _SILVER_FULL) + f"""
, first_drop AS (SELECT min(drop_date) AS day FROM sensor_links),
first_links AS (
  SELECT DISTINCT equipment_id, {_read_int('sensor_id')} AS sensor_id
  FROM sensor_links, first_drop WHERE drop_date = day),
first_register AS (
  SELECT DISTINCT equipment_id, group_name, name, true AS known FROM equipment_drops, first_drop WHERE drop_date <= day),
published AS (
  SELECT l.equipment_id, e.sensor_id, e.timestamp, e.temperature, e.vibration, r.group_name, r.name, r.known
  FROM events AS e
  LEFT JOIN first_links AS l ON l.sensor_id = e.sensor_id
  LEFT JOIN first_register AS r ON r.equipment_id = {_read_bigint('l.equipment_id')}),
unmapped AS (
  SELECT DISTINCT timestamp, sensor_id, coalesce(CAST(temperature AS VARCHAR), '') AS t,
         coalesce(CAST(vibration AS VARCHAR), '') AS v
  FROM published WHERE known IS NULL),
tagged AS (
  SELECT {_SERVING_COLUMNS}, false AS repaired FROM published
  UNION ALL SELECT {_SERVING_COLUMNS}, true FROM silver)
SELECT {_SERVING_COLUMNS} FROM tagged
WHERE repaired = ((timestamp, sensor_id, coalesce(CAST(temperature AS VARCHAR), ''),
                   coalesce(CAST(vibration AS VARCHAR), '')) IN (SELECT (timestamp, sensor_id, t, v) FROM unmapped))"""

_WITHOUT_FAULTY_DROP = """
log_lines AS (SELECT * FROM main.log_lines WHERE drop_date <> DATE '2024-06-17'),
sensor_links AS (SELECT * FROM main.sensor_links WHERE drop_date <> DATE '2024-06-17'),
equipment_drops AS (SELECT * FROM main.equipment_drops WHERE drop_date <> DATE '2024-06-17')"""

SERVING_WITHOUT_FAULTY_DROP = _with(_WITHOUT_FAULTY_DROP, _parsed(), _KEPT, _DIMENSIONS, _SILVER_FULL) + f"""
SELECT {_SERVING_COLUMNS} FROM silver"""

SENSOR_ALARM_EPISODES = """
SELECT sensor_id, min(t) AS started, max(t) AS ended, count(*) AS failures
FROM (
    SELECT *, sum(CASE WHEN t - before <= INTERVAL 1 HOUR THEN 0 ELSE 1 END) OVER (PARTITION BY sensor_id ORDER BY t) AS episode
    FROM (
        SELECT sensor_id, "timestamp" AS t, lag("timestamp") OVER (PARTITION BY sensor_id ORDER BY "timestamp") AS before
        FROM (SELECT DISTINCT sensor_id, "timestamp" FROM failure_events)
    )
)
GROUP BY sensor_id, episode"""

GROUP_WORKLOAD_BY_HOUR_OF_WEEK = """
WITH failures AS (SELECT DISTINCT group_name, sensor_id, "timestamp" AS t FROM failure_events),
starts AS (
    SELECT group_name, date_trunc('hour', t) AS h
    FROM (SELECT *, lag(t) OVER (PARTITION BY group_name, sensor_id ORDER BY t) AS before FROM failures)
    WHERE before IS NULL OR t - before > INTERVAL 1 HOUR),
hours AS (
    SELECT unnest(generate_series(date_trunc('hour', min(t)), date_trunc('hour', max(t)), INTERVAL 1 HOUR)) AS h
    FROM failures),
counted AS (
    SELECT g.group_name, hours.h, count(starts.h) AS n
    FROM (SELECT DISTINCT group_name FROM failures) g CROSS JOIN hours
    LEFT JOIN starts ON starts.h = hours.h AND starts.group_name IS NOT DISTINCT FROM g.group_name
    GROUP BY ALL)
SELECT group_name, isodow(h)::INT AS weekday, hour(h)::INT AS hour, count(*) AS weeks, sum(n)::BIGINT AS episodes,
    median(n) AS usual_episodes, max(n) AS most_episodes
FROM counted GROUP BY ALL HAVING sum(n) > 0"""

_EQUIPMENT_FAILURES = f"""
failures AS (
    SELECT DISTINCT {_read_bigint('equipment_id')} AS id, epoch_us("timestamp") AS t
    FROM failure_events WHERE {_read_bigint('equipment_id')} IS NOT NULL)"""

# Seconds before a follower's failures: each failure adds those that its predecessor has not covered.
EQUIPMENT_FAILURE_CASCADES = f"""
WITH {_EQUIPMENT_FAILURES},
ends AS (SELECT min(t) AS first, max(t) AS last FROM failures),
shares AS (
    SELECT id, sum(greatest(0, t - greatest(t - 3600000000, coalesce(before, first), first))) / max(last - first) AS share
    FROM (SELECT id, t, lag(t) OVER (PARTITION BY id ORDER BY t) AS before FROM failures), ends
    GROUP BY id),
pairs AS (
    SELECT a.id AS leader_id, b.id AS follower_id, count(DISTINCT a.t) AS followed
    FROM failures a JOIN failures b ON b.t > a.t AND b.t <= a.t + 3600000000 AND a.id <> b.id
    GROUP BY ALL),
totals AS (SELECT id, count(*) AS leader_failures FROM failures GROUP BY id)
SELECT leader_id, follower_id, leader_failures, followed, leader_failures * share AS by_chance
FROM pairs JOIN totals ON leader_id = totals.id JOIN shares ON follower_id = shares.id"""

SENSOR_SURVIVAL_BY_GROUP = """
WITH days AS (
    SELECT DISTINCT group_name, sensor_id, CAST("timestamp" AT TIME ZONE 'UTC' AS DATE) AS day FROM failure_events
    WHERE CAST("timestamp" AT TIME ZONE 'UTC' AS DATE) <= DATE '2024-06-29'),
runs AS (
    SELECT group_name, lead(day) OVER w IS NOT NULL AS ended, coalesce(lead(day) OVER w, DATE '2024-06-29') - day AS length
    FROM days WINDOW w AS (PARTITION BY group_name, sensor_id ORDER BY day)),
lengths AS (SELECT DISTINCT group_name, length FROM runs WHERE ended),
risks AS (
    SELECT l.group_name, l.length, count(*) AS at_risk, count(*) FILTER (WHERE r.ended AND r.length = l.length) AS ended
    FROM lengths l JOIN runs r ON r.group_name IS NOT DISTINCT FROM l.group_name AND r.length >= l.length
    GROUP BY ALL)
SELECT group_name, CAST(length AS INTEGER) AS days, at_risk, ended,
       product(1 - ended / at_risk) OVER (PARTITION BY group_name ORDER BY length) AS survival
FROM risks"""

REJECTED_LINE_FORMATS = _with(_parsed()) + r"""
SELECT CASE WHEN ts IS NULL THEN 'no_timestamp' ELSE 'no_sensor' END AS reason,
       trim(regexp_replace(regexp_replace(regexp_replace(regexp_replace(
           value, '([ \t\n\r])[+-]([0-9])', '\1\2', 'g'), '[0-9]+', '0', 'g'), '\p{L}+', 'a', 'g'), '[ \t\n\r]+', ' ', 'g'), ' ') AS pattern,
       count(*) AS lines, min(drop_date) AS first_drop, max(drop_date) AS last_drop, min(value) AS example
FROM parsed WHERE ts IS NULL OR sensor_id IS NULL
GROUP BY ALL"""

SERVING_WITH_ONE_NAME_PER_ASSET = f"""
WITH latest AS (
    SELECT equipment_id AS id, group_name, name FROM equipment_drops WHERE equipment_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY equipment_id ORDER BY drop_date DESC, group_name ASC NULLS LAST, name ASC NULLS LAST) = 1),
named AS (
    SELECT coalesce(CAST(l.id AS VARCHAR), f.equipment_id) AS equipment_id, sensor_id, "timestamp", temperature, vibration,
           l.group_name, l.name
    FROM failure_events f LEFT JOIN latest l ON l.id = {_read_bigint('f.equipment_id')})
SELECT * FROM named
QUALIFY row_number() OVER (
    PARTITION BY equipment_id, sensor_id, "timestamp"
    ORDER BY temperature ASC NULLS LAST, vibration ASC NULLS LAST, group_name ASC NULLS LAST, name ASC NULLS LAST) = 1"""

SERVING_WITH_RESTORED_READINGS = _with(_parsed(), _KEPT) + r"""
, again AS (
    SELECT "timestamp", sensor_id, temperature, vibration,
           TRY_CAST(NULLIF(regexp_extract(value, '(?i)temperature\s+([+-]?[0-9.]+)', 1), '') AS FLOAT) AS t,
           TRY_CAST(NULLIF(regexp_extract(value, '(?i)vibration\s+([+-]?[-0-9.]+)', 1), '') AS FLOAT) AS v
    FROM kept),
agreed AS (
    SELECT "timestamp", sensor_id, temperature, vibration,
           CASE WHEN count(DISTINCT t) = 1 THEN min(t) END AS t, CASE WHEN count(DISTINCT v) = 1 THEN min(v) END AS v
    FROM again GROUP BY "timestamp", sensor_id, temperature, vibration)
SELECT equipment_id, f.sensor_id, f."timestamp", coalesce(f.temperature, t) AS temperature, coalesce(f.vibration, v) AS vibration, group_name, name
FROM failure_events f LEFT JOIN agreed a
  ON a.sensor_id = f.sensor_id AND a."timestamp" = f."timestamp"
 AND a.temperature IS NOT DISTINCT FROM f.temperature AND a.vibration IS NOT DISTINCT FROM f.vibration"""
