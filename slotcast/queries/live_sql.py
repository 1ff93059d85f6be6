"""DuckDB reference SQL for the final results of the page and streaming queries.

HTML is tokenized into tags and text, and a running count of open divs tracks nesting depth. Only
whitespace entities are supported.
"""

from slotcast.queries.evaluation_sql import PUBLISH_CURRENT_FORECASTS, RIDE_SLUG
from slotcast.queries.ingest_sql import (
    COLLAPSE_SLOTS,
    DECIMAL_NUMBER,
    DOWNLOAD_LINES,
    LOAD_WATCH_LIST,
)
from slotcast.queries.panel_sql import DENSE_PANEL
from slotcast.streaming.monitor import DEFAULT_CHANNEL

_SPACE = r"(\s|\x{a0}|&nbsp;|&#(9|10|13|32|160);)"


def _attribute_sql(name: str) -> str:
    return rf"""trim(regexp_extract(
        token, '(?i)\s{name}\s*=\s*("[^"]*"|''[^'']*''|[^\s>]*)', 1), '"''')"""


EXTRACT_PAGE_READINGS = rf"""
WITH fetched AS (
    SELECT DISTINCT snapshot_id, url, polled_at, html
    FROM page_snapshots WHERE status = 200 AND content_type ILIKE '%html%'
), tokens AS (
    SELECT snapshot_id, unnest(parts) AS token, generate_subscripts(parts, 1) AS place
    FROM (SELECT snapshot_id, regexp_extract_all(html,
              '(?is)<!--.*?-->|<script.*?</script>|<(?:[^>"'']|"[^"]*"|''[^'']*'')*>|[^<]+'
          ) AS parts
          FROM fetched)
), nested AS (
    SELECT *, regexp_matches(token, '(?i)^<div[\s>]') AS opens,
           sum(opens::INT - regexp_matches(token, '(?i)^</div[\s>]')::INT)
               OVER (PARTITION BY snapshot_id ORDER BY place) AS depth
    FROM tokens
), divs AS (
    SELECT div.snapshot_id, div.token, div.place AS first_place,
           coalesce(min(later.place), 1e9) AS last_place
    FROM nested AS div
    LEFT JOIN nested AS later ON later.snapshot_id = div.snapshot_id
        AND later.place > div.place AND later.depth < div.depth
    WHERE div.opens AND regexp_matches(div.token, 'wait-menu|data-number') GROUP BY ALL
), menus AS (
    SELECT * FROM divs WHERE {_attribute_sql("id")} = 'wait-menu'
    QUALIFY row_number() OVER (PARTITION BY snapshot_id ORDER BY first_place) = 1
), items AS (
    SELECT * FROM divs WHERE 'data-number' IN regexp_split_to_array({_attribute_sql("class")}, '\s+')
), texts AS (
    SELECT items.snapshot_id, items.first_place,
           string_agg(regexp_replace(piece.token, '^{_SPACE}+|{_SPACE}+$', '', 'g'), ''
                      ORDER BY piece.place) AS text
    FROM items
    JOIN menus ON menus.snapshot_id = items.snapshot_id
        AND items.first_place > menus.first_place AND items.first_place < menus.last_place
    LEFT JOIN tokens AS piece ON piece.snapshot_id = items.snapshot_id AND piece.token NOT LIKE '<%'
        AND piece.place BETWEEN items.first_place AND items.last_place
    GROUP BY ALL
), shown AS (
    SELECT snapshot_id,
           list(CASE WHEN regexp_full_match(text, '{DECIMAL_NUMBER}') THEN text::DOUBLE ELSE -9 END
                ORDER BY first_place) AS numbers
    FROM texts GROUP BY snapshot_id HAVING count(*) >= 2
)
SELECT snapshot_id, url, split(url, '/')[-2] AS ride, polled_at, numbers IS NOT NULL AS parse_ok,
       numbers[1] AS wait, numbers[2] AS daily_average
FROM fetched LEFT JOIN shown USING (snapshot_id)"""

FETCH_HEALTH = f"""
WITH polls AS (
    SELECT snapshot_id, polled.url, timezone('Europe/Paris', polled.polled_at)::DATE AS date,
           CASE WHEN status IS NULL THEN 1 WHEN status <> 200 THEN 2 WHEN parse_ok IS NULL THEN 3
                WHEN NOT parse_ok THEN 4 WHEN wait = -9 THEN 5 ELSE 6 END AS outcome
    FROM page_snapshots AS polled LEFT JOIN ({EXTRACT_PAGE_READINGS}) USING (snapshot_id)
)
SELECT url, date, count(*) AS n_deliveries, count(DISTINCT snapshot_id) AS n_snapshots,
       count(DISTINCT snapshot_id) FILTER (outcome = 1) AS n_no_response,
       count(DISTINCT snapshot_id) FILTER (outcome = 2) AS n_bad_status,
       count(DISTINCT snapshot_id) FILTER (outcome = 3) AS n_not_html,
       count(DISTINCT snapshot_id) FILTER (outcome = 4) AS n_unreadable,
       count(DISTINCT snapshot_id) FILTER (outcome = 5) AS n_no_number,
       count(DISTINCT snapshot_id) FILTER (outcome = 6) AS n_numeric
FROM polls GROUP BY url, date"""

_LIVE = f"""(
SELECT *, local_ts::DATE AS date, time_bucket(INTERVAL 5 MINUTE, local_ts) AS ts
FROM (SELECT *, timezone('Europe/Paris', polled_at) AS local_ts FROM ({EXTRACT_PAGE_READINGS}))
WHERE parse_ok AND local_ts::TIME > TIME '09:00' AND local_ts::TIME < TIME '23:00'
)"""

_THRESHOLDS = f"(SELECT url, threshold FROM ({LOAD_WATCH_LIST}))"

STREAM_DAILY_ARCHIVE = f"""
SELECT snapshot_id, url, ride, date, local_ts, ts, wait, daily_average FROM {_LIVE}"""

FILL_PANEL_FROM_LIVE_ARCHIVE = f"""
SELECT ride, ts, n_live, live_wait,
       CASE WHEN n_readings IS NULL THEN 'live' ELSE 'download' END AS source,
       CASE WHEN n_readings IS NULL THEN live_wait ELSE panel.wait END AS wait
FROM (SELECT *, {RIDE_SLUG} AS slug FROM ({DENSE_PANEL})) AS panel
JOIN (SELECT ride AS slug, ts, count(*) AS n_live, max(wait) AS live_wait
      FROM {_LIVE} WHERE isfinite(wait) AND wait >= 0 GROUP BY ALL) USING (slug, ts)
LEFT JOIN ({COLLAPSE_SLOTS}) USING (ride, ts)"""

STREAM_SLOT_READINGS = f"""
SELECT url, ts, ride, snapshot_id, wait, daily_average,
       count(*) OVER (PARTITION BY url, ts) AS n_readings
FROM {_LIVE} QUALIFY row_number() OVER (PARTITION BY url, ts ORDER BY polled_at, snapshot_id) = 1"""

STREAM_THRESHOLD_ALERTS = f"""
SELECT snapshot_id, url, ride, date, local_ts, wait, threshold,
       concat('SLACK: ', ride, ' wait time (', wait, ' min) is below threshold') AS text
FROM {_LIVE} JOIN {_THRESHOLDS} USING (url) WHERE wait > 0 AND wait < threshold"""

STREAM_DAY_CLOSE_NOTICES = f"""
SELECT DISTINCT date, timezone('Europe/Paris', date + TIME '23:00') AS closed_at,
       'saved wait time file for ' || date AS text
FROM {_LIVE}"""

MONITOR_LIVE_WAITS = f"""
SELECT 'alert:' || snapshot_id AS message_key, 'alert' AS kind, date,
       '{DEFAULT_CHANNEL}' AS channel, text
FROM ({STREAM_THRESHOLD_ALERTS})
UNION ALL
SELECT 'notice:' || date, 'notice', date, '{DEFAULT_CHANNEL}', text
FROM ({STREAM_DAY_CLOSE_NOTICES})"""

STREAM_LATEST_WAITS = f"""
SELECT url, ride, snapshot_id, local_ts, wait, daily_average, threshold,
       coalesce(wait > 0 AND wait < threshold, false) AS is_short
FROM {_LIVE} LEFT JOIN {_THRESHOLDS} USING (url)
QUALIFY row_number() OVER (PARTITION BY url ORDER BY polled_at DESC, snapshot_id DESC) = 1"""

STREAM_DAILY_RIDE_SUMMARY = f"""
SELECT url, date, ride, count(*) AS n_readings, count(*) FILTER (wait > 0) AS n_open,
       count(*) FILTER (wait = 0) AS n_closed, min(wait) FILTER (wait > 0) AS shortest_wait,
       max(wait) FILTER (wait > 0) AS peak_wait, avg(wait) FILTER (wait > 0) AS mean_wait,
       last(daily_average ORDER BY polled_at, snapshot_id) AS posted_average
FROM {_LIVE} GROUP BY url, date, ride"""

STREAM_LIVE_FORECAST_ERRORS = f"""
SELECT url, ride, model, date, count(*) AS n, avg(abs(prediction - wait)) AS mae,
       avg(prediction - wait) AS bias, avg((abs(prediction - wait) <= 10)::INT) AS accuracy10
FROM (SELECT url, ride AS slug, ts, wait FROM {_LIVE} WHERE wait >= 0)
JOIN (SELECT *, {RIDE_SLUG} AS slug FROM ({PUBLISH_CURRENT_FORECASTS})) USING (slug, ts)
WHERE prediction IS NOT NULL GROUP BY url, ride, model, date"""

STREAM_DOWNLOAD_SLOTS = f"""
SELECT ride, ts, max(coalesce(wait, 0)) AS wait, count(DISTINCT source_file) AS n_files
FROM ({DOWNLOAD_LINES}) WHERE usable GROUP BY ride, ts"""

CLOSE_MONITORED_DAYS = f"""
SELECT 'wait_time_' || date || '.csv' AS file_name, nullif(ride, '') AS ride, date,
    strftime(ts, '%H:%M:%S') AS time, wait, daily_average,
    'saved wait time file for ' || date AS notice
FROM ({STREAM_DAILY_ARCHIVE})
"""
