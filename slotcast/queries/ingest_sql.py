"""DuckDB reference SQL for the ingest queries, over views named after the input tables."""

_CLOCK = r"(?:[01]?\d|2[0-3]):[0-5]\d(?::[0-5]\d)?"
DECIMAL_NUMBER = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"


def validate_lines_sql(relation: str) -> str:
    """Build SQL that adds ``read_at``, ``ts``, ``wait`` and ``usable`` to raw readings."""
    return rf"""
SELECT *, coalesce(ride <> '' AND read_at IS NOT NULL, false) AS usable,
       make_timestamp(round_even(epoch(read_at) / 300, 0)::BIGINT * 300000000) AS ts
FROM (
    SELECT *, CASE WHEN isfinite(wait_time) THEN wait_time END AS wait,
           CASE WHEN regexp_matches(text, '^0000|/0000') THEN NULL
                WHEN regexp_full_match(
                    text, '\d{{4}}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d+)?)?')
                THEN try_strptime(
                    replace(text[:19], 'T', ' '), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M'])
                WHEN regexp_full_match(text, '\d\d?/\d\d?/\d{{4}} {_CLOCK}')
                THEN coalesce(try_strptime(text, ['%m/%d/%Y %H:%M:%S', '%m/%d/%Y %H:%M']),
                              try_strptime(text, ['%d/%m/%Y %H:%M:%S', '%d/%m/%Y %H:%M']))
           END AS read_at
    FROM (SELECT *, trim(date_time, ' ') AS text FROM {relation})
)"""


def _field_sql(header: str) -> str:
    return f"nullif(fields[list_position(header, '{header}')], '')"


HISTORY_LINES = validate_lines_sql("wait_readings")

DOWNLOAD_LINES = validate_lines_sql(rf"""(
WITH lines AS (
    SELECT file_name, unnest(parts) AS line, generate_subscripts(parts, 1) AS number
    FROM (SELECT file_name,
                 regexp_split_to_array(ltrim(csv_text, chr(65279)), '\r?\n|\r$') AS parts
          FROM download_files WHERE file_name LIKE 'download%.csv')
), records AS (
    SELECT file_name, number,
           [CASE WHEN cell LIKE '"%' THEN replace(cell[2:-2], '""', '"') ELSE cell END
            FOR cell IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)] AS fields
    FROM lines
    WHERE regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),)+')
)
SELECT file_name AS source_file, {_field_sql("Ride")} AS ride, {_field_sql("Date/Time")} AS date_time,
       {_field_sql("Park")} AS park,
       CASE WHEN regexp_full_match({_field_sql("Wait Time")}, '{DECIMAL_NUMBER}')
            THEN try_cast({_field_sql("Wait Time")} AS DOUBLE) END AS wait_time
FROM records
JOIN (SELECT file_name, fields AS header FROM records WHERE number = 1) USING (file_name)
WHERE number > 1 AND len(fields) = len(header)
)""")

CLEAN_READINGS = f"""
SELECT DISTINCT ride, park, read_at, ts, wait FROM ({HISTORY_LINES}) WHERE usable"""

INGEST_DOWNLOAD_FILES = f"""
SELECT DISTINCT ride, park, read_at, ts, wait FROM ({DOWNLOAD_LINES}) WHERE usable"""

IN_PARK_HOURS = "(ts::TIME > TIME '08:00' AND ts::TIME < TIME '20:00')"

AUDIT_DOWNLOAD_SOURCES = f"""
WITH lines AS ({HISTORY_LINES}),
held AS (
    SELECT *, count(*) OVER (PARTITION BY ride, park, read_at, wait) AS files
    FROM (SELECT DISTINCT source_file, ride, park, read_at, ts, wait FROM lines WHERE usable)
), readings AS (
    SELECT source_file, count(*) AS n, count(*) FILTER (files > 1) AS shared,
           count(*) FILTER (wait IS NULL) AS blank,
           count(*) FILTER (NOT {IN_PARK_HOURS}) AS outside, min(ts) AS first_ts, max(ts) AS last_ts
    FROM held GROUP BY ALL
), files AS (
    SELECT source_file, count(*) AS n_lines, count(*) FILTER (usable) AS n_usable,
           count(*) FILTER (coalesce(ride, '') = '') AS n_bad_ride
    FROM lines GROUP BY ALL
)
SELECT source_file, n_lines, n_bad_ride, n_lines - n_usable - n_bad_ride AS n_bad_time,
       coalesce(n, 0) AS n_readings, n_usable - coalesce(n, 0) AS n_repeats,
       coalesce(shared, 0) AS n_shared, coalesce(blank, 0) AS n_null_wait,
       coalesce(outside, 0) AS n_outside_hours, first_ts, last_ts
FROM files LEFT JOIN readings USING (source_file)"""

DATED_WEATHER = r"""
SELECT DISTINCT try_strptime(trim(weather_date, ' '), '%d/%m/%Y')::DATE AS date,
       CASE WHEN isfinite(max_temp) THEN max_temp END AS max_temp,
       CASE WHEN isfinite(avg_temp) THEN avg_temp END AS avg_temp
FROM daily_weather
WHERE regexp_full_match(weather_date, ' *\d\d?/\d\d?/\d{4} *') AND date IS NOT NULL"""

LOAD_WEATHER = (
    f"SELECT * FROM ({DATED_WEATHER}) QUALIFY count(*) OVER (PARTITION BY date) = 1"
)

LOAD_WATCH_LIST = """
SELECT url, split(url, '/')[-3] AS park, split(url, '/')[-2] AS ride,
       max(threshold) FILTER (isfinite(threshold)) AS threshold,
       url LIKE '%/' AS well_formed, count(*) AS n_entries
FROM watch_list GROUP BY url"""

COLLAPSE_SLOTS = f"""
SELECT ride, ts, max(coalesce(wait, 0)) AS wait, min(coalesce(wait, 0)) AS lowest_wait,
       count(*) AS n_readings
FROM ({CLEAN_READINGS}) GROUP BY ride, ts"""

RIDE_COVERAGE = f"""
WITH readings AS ({CLEAN_READINGS})
SELECT ride, count(*) AS n_readings, min(ts::DATE) AS first_date, max(ts::DATE) AS last_date,
       (max(ts::DATE) - min(ts::DATE))::INT AS span_days, count(DISTINCT ts::DATE) AS n_dates,
       count(DISTINCT ts) FILTER {IN_PARK_HOURS} AS n_slots,
       count(DISTINCT ts::TIME) FILTER {IN_PARK_HOURS} AS n_times_of_day,
       n_slots / (SELECT 143 * (max(ts::DATE) - min(ts::DATE) + 1) FROM readings) AS observed_share
FROM readings GROUP BY ride"""

_READING_ORDER = "read_at, wait NULLS LAST, park NULLS LAST"

ORDER_RIDE_READINGS = f"""
SELECT row_number() OVER (ORDER BY ride, {_READING_ORDER}) - 1 AS row_index,
       row_number() OVER (PARTITION BY ride ORDER BY {_READING_ORDER}) - 1 AS index_in_ride, *
FROM ({CLEAN_READINGS})"""

FILL_PARK_LABELS = f"""
SELECT ride, read_at, wait, park,
       coalesce(last_value(park IGNORE NULLS) OVER (in_order ROWS UNBOUNDED PRECEDING),
                first_value(park IGNORE NULLS)
                    OVER (in_order ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS filled_park
FROM ({CLEAN_READINGS})
WINDOW in_order AS (PARTITION BY ride ORDER BY {_READING_ORDER})"""

READING_TIME_PARTS = f"""
SELECT read_at, count(*) AS n_readings, read_at::DATE AS date,
       strftime(read_at, '%H:%M:%S') AS time_text,
       (hour(read_at) * 60 + minute(read_at))::INT AS minute_of_day,
       (minute_of_day * 60 + second(read_at))::INT AS second_of_day,
       (isodow(read_at) - 1)::INT AS weekday, (isodow(read_at) <= 5)::INT AS is_weekday,
       epoch(read_at::DATE)::BIGINT AS midnight_epoch, read_at::DATE::TIMESTAMP AS midnight,
       make_timestamp(floor(epoch(read_at) / 300)::BIGINT * 300000000) AS slot_floor,
       make_timestamp(ceil(epoch(read_at) / 300)::BIGINT * 300000000) AS slot_ceil
FROM ({CLEAN_READINGS}) GROUP BY read_at"""

MINUTE_OF_DAY = "(hour(ts) * 60 + minute(ts))::INT"
_ANGLES = {
    "day": "2 * pi() * (isodow(ts) - 1) / 7",
    "time": f"2 * pi() * {MINUTE_OF_DAY} / 1440",
}
_CYCLES = {
    f"{name}_{func}": f"{func}({angle})"
    for name, angle in _ANGLES.items()
    for func in ("sin", "cos")
}
CYCLES = ", ".join(f"{value} AS {name}" for name, value in _CYCLES.items())
ROUNDED_CYCLES = ", ".join(
    f"round({value}, 5) + 0.0 AS {name}" for name, value in _CYCLES.items()
)

CYCLIC_TIME_ENCODING = f"""
SELECT *, (atan2(time_sin, time_cos) / (2 * pi()) * 1440 + 1440) % 1440 AS decoded_minute
FROM (SELECT DISTINCT ts, {MINUTE_OF_DAY} AS minute_of_day, {ROUNDED_CYCLES}
      FROM ({CLEAN_READINGS}))"""

# Exact values for validating the two approximate queries.
EXACT_MONTHLY_COVERAGE = f"""
SELECT date_trunc('month', ts)::DATE AS month, count(*) AS n_lines, count(DISTINCT ride) AS rides,
       count(DISTINCT (ride, ts::DATE)) AS ride_days, count(DISTINCT (ride, ts)) AS ride_slots
FROM ({HISTORY_LINES}) WHERE usable GROUP BY ALL"""

RUNNING_WAITS = f"""
SELECT ride, (isodow(ts) <= 5)::INT AS is_weekday, hour(ts)::INT AS hour, list(wait) AS "values"
FROM ({CLEAN_READINGS}) WHERE wait > 0 GROUP BY ALL"""
