"""Reference SQL for the operators, over the stored tables as views named
crop_samples, farm_readings, weather_replies and advice_requests.

Each statement restates what an operator returns in plain SQL that DuckDB
runs; tests compare the Spark result with it. Shared steps are common table
expressions reused by several statements.
"""

# Each reading once, kept rows only, labels normalised, region and UTC date.
CLEAN_READINGS_CTE = """
clean_readings AS (
  SELECT DISTINCT reading_id, "N" AS n, "P" AS p, "K" AS k, temperature, humidity, ph, rainfall,
    regexp_replace(lower(label), '^ +| +$', '', 'g') AS label, multiplier_id, farm_id,
    "timestamp", sent_at, 'India' AS region, CAST(timezone('UTC', "timestamp") AS DATE) AS date
  FROM farm_readings
  WHERE "N" IS NOT NULL AND "P" IS NOT NULL AND "K" IS NOT NULL AND ph IS NOT NULL
    AND NOT isnan(ph) AND ph >= 0 AND ph <= 14
)"""

# Per-reading coordinates from the hashed draws keyed on reading_id.
SILVER_CTE = CLEAN_READINGS_CTE + """,
silver AS (
  SELECT reading_id, n, p, k, temperature, humidity, ph, rainfall, label, multiplier_id, farm_id,
    "timestamp", sent_at, region,
    20.59 + ((('0x' || substr(md5(concat_ws('|', '42', 'lat', CAST(reading_id AS VARCHAR))), 1, 8))::BIGINT
      / 4294967296) * 4.0 - 2.0) AS lat,
    78.96 + ((('0x' || substr(md5(concat_ws('|', '42', 'lon', CAST(reading_id AS VARCHAR))), 1, 8))::BIGINT
      / 4294967296) * 4.0 - 2.0) AS lon,
    date
  FROM clean_readings
)"""

DAILY_STATS_CTE = SILVER_CTE + """,
daily_stats AS (
  SELECT farm_id, region, label, date, avg(temperature) AS avg_temp, avg(humidity) AS avg_humidity,
    avg(ph) AS avg_ph, avg(n) AS avg_n, avg(p) AS avg_p, avg(k) AS avg_k, max(lat) AS lat, max(lon) AS lon
  FROM silver GROUP BY farm_id, region, label, date
)"""

LATEST_STATUS_CTE = SILVER_CTE + """,
latest_status AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY farm_id, label
      ORDER BY "timestamp" DESC NULLS LAST, reading_id ASC) AS rn
    FROM silver) WHERE rn = 1
)"""

DAILY_REPORT = f"""farm_id, region, label, date, avg_temp AS avg_temp,
  avg_humidity AS avg_humidity, avg_ph AS avg_ph, avg_n AS avg_n,
  avg_p AS avg_p, avg_k AS avg_k, lat, lon"""

CLEAN_READINGS_SQL = "WITH " + CLEAN_READINGS_CTE + " SELECT * FROM clean_readings"
SILVER_SQL = "WITH " + SILVER_CTE + " SELECT * FROM silver"
DAILY_STATS_SQL = "WITH " + DAILY_STATS_CTE + " SELECT " + DAILY_REPORT + " FROM daily_stats"
LATEST_STATUS_SQL = "WITH " + LATEST_STATUS_CTE + " SELECT * FROM latest_status"

READINGS_ONCE_CTE = """
readings_once AS (SELECT DISTINCT * FROM farm_readings)"""

DEDUPE_READINGS_SQL = "WITH " + READINGS_ONCE_CTE + " SELECT * FROM readings_once"

READING_QUARANTINE_SQL = "WITH " + READINGS_ONCE_CTE + """
SELECT * FROM (
  SELECT *, CASE
      WHEN "N" IS NULL OR "P" IS NULL OR "K" IS NULL THEN 'missing_nutrient'
      WHEN ph IS NULL OR isnan(ph) THEN 'missing_ph'
      WHEN ph < 0 OR ph > 14 THEN 'ph_out_of_range' END AS reason
  FROM readings_once) WHERE reason IS NOT NULL"""

CROP_COUNTS_SQL = "SELECT label, count(*) AS row_count FROM farm_readings GROUP BY label"

DISTINCT_CROPS_SQL = "SELECT DISTINCT label FROM farm_readings"

LABEL_VARIANTS_SQL = "WITH " + READINGS_ONCE_CTE + """,
counts AS (SELECT label AS raw_label, count(*) AS readings FROM readings_once GROUP BY label)
SELECT raw_label, regexp_replace(lower(raw_label), '^ +| +$', '', 'g') AS normalised, readings,
  count(*) OVER (PARTITION BY regexp_replace(lower(raw_label), '^ +| +$', '', 'g')) AS variants
FROM counts"""

ROW_COUNT_SQL = "WITH " + CLEAN_READINGS_CTE + """
SELECT 'crop_samples' AS table_name, count(*) AS row_count, count(DISTINCT "N") AS distinct_first FROM crop_samples
UNION ALL SELECT 'farm_readings', count(*), count(DISTINCT reading_id) FROM farm_readings
UNION ALL SELECT 'weather_replies', count(*), count(DISTINCT grid_lat) FROM weather_replies
UNION ALL SELECT 'advice_requests', count(*), count(DISTINCT request_id) FROM advice_requests
UNION ALL SELECT 'clean_readings', count(*), count(DISTINCT reading_id) FROM clean_readings"""

TOP_CROPS_SQL = "WITH " + CLEAN_READINGS_CTE + """
SELECT CAST(row_number() OVER (ORDER BY row_count DESC, label ASC NULLS FIRST) AS INTEGER) AS rank, label, row_count
FROM (SELECT label, count(*) AS row_count FROM clean_readings GROUP BY label)
ORDER BY row_count DESC, label ASC NULLS FIRST LIMIT 20"""

REGION_COUNTS_SQL = "WITH " + LATEST_STATUS_CTE + " SELECT region, count(*) AS row_count FROM latest_status GROUP BY region"
DISTINCT_REGIONS_SQL = "WITH " + LATEST_STATUS_CTE + " SELECT DISTINCT region FROM latest_status"
DISTINCT_CROP_REGIONS_SQL = "WITH " + LATEST_STATUS_CTE + " SELECT DISTINCT label, region FROM latest_status"
DISTINCT_LOCATIONS_SQL = "WITH " + LATEST_STATUS_CTE + """
SELECT DISTINCT lat, lon FROM latest_status WHERE lat IS NOT NULL AND lon IS NOT NULL"""
FIRST_ROW_SQL = "WITH " + LATEST_STATUS_CTE + """
SELECT * FROM latest_status ORDER BY farm_id ASC NULLS FIRST, label ASC NULLS FIRST LIMIT 1"""

# Each dated daily-stats row under 'All' and under its own label.
SELECTION_CTE = DAILY_STATS_CTE + """,
selection AS (
  SELECT 'All' AS crop, * FROM daily_stats WHERE date IS NOT NULL
  UNION ALL
  SELECT label AS crop, * FROM daily_stats WHERE date IS NOT NULL AND label IS NOT NULL AND label <> 'All'
),
figures AS (
  SELECT date, crop, count(*) AS row_count,
    avg(CASE WHEN NOT isnan(lat) THEN lat END) AS lat, avg(CASE WHEN NOT isnan(lon) THEN lon END) AS lon,
    avg(CASE WHEN NOT isnan(avg_temp) THEN avg_temp END) AS temperature,
    avg(CASE WHEN NOT isnan(avg_humidity) THEN avg_humidity END) AS humidity
  FROM selection GROUP BY date, crop
),
options AS (
  SELECT 0 AS position, 'All' AS crop
  UNION ALL
  SELECT CAST(row_number() OVER (ORDER BY label) AS INTEGER), label
  FROM (SELECT DISTINCT label FROM daily_stats WHERE label IS NOT NULL)
),
spine AS (
  SELECT CAST(d AS DATE) AS date, crop
  FROM generate_series(TIMESTAMP '2026-04-15', TIMESTAMP '2026-05-05', INTERVAL 1 DAY) AS t(d), options
),
spine_figures AS (
  SELECT s.date, s.crop, coalesce(f.row_count, 0) AS row_count, f.lat, f.lon, f.temperature, f.humidity,
    CASE WHEN s.date > DATE '2026-04-25' THEN 'Forecast'
      WHEN coalesce(f.row_count, 0) = 0 THEN 'No data'
      WHEN s.date = DATE '2026-04-25' THEN 'Live' ELSE 'Historical' END AS mode
  FROM spine s LEFT JOIN figures f ON f.date = s.date AND f.crop = s.crop
)"""

CROP_OPTIONS_SQL = "WITH " + SELECTION_CTE + " SELECT position, crop FROM options"
DAY_CROP_SELECTION_SQL = "WITH " + SELECTION_CTE + " SELECT crop, " + DAILY_REPORT + " FROM selection"
VIEW_MODE_SQL = "WITH " + SELECTION_CTE + " SELECT date, crop, mode, row_count FROM spine_figures"
CENTROID_SQL = "WITH " + SELECTION_CTE + f"""
SELECT date, crop, row_count, lat AS lat, lon AS lon FROM figures"""
HISTORICAL_WEATHER_SQL = "WITH " + SELECTION_CTE + f"""
SELECT date, crop, row_count, temperature AS temperature, humidity AS humidity,
  'Historical Record' AS conditions FROM figures"""
NUTRIENT_SERIES_SQL = "WITH " + SELECTION_CTE + f"""
SELECT date, crop, farm_id, region, label, avg_n AS avg_n, avg_p AS avg_p,
  avg_k AS avg_k FROM selection"""
PH_SERIES_SQL = "WITH " + SELECTION_CTE + f"""
SELECT date, crop, farm_id, region, label, avg_ph AS avg_ph FROM selection"""

COLOR_EXPR = """CASE lower(label) WHEN 'rice' THEN [255, 99, 71] WHEN 'maize' THEN [255, 215, 0]
  WHEN 'chickpea' THEN [50, 205, 50] ELSE [200, 200, 200] END"""
CROP_COLOR_SQL = "WITH " + DAILY_STATS_CTE + f" SELECT label, {COLOR_EXPR} AS color FROM (SELECT DISTINCT label FROM daily_stats)"
MAP_POINTS_SQL = "WITH " + SELECTION_CTE + f"""
SELECT date, crop, farm_id, region, label, [lon, lat] AS position, {COLOR_EXPR} AS color, 8000 AS radius,
  'Crop: ' || coalesce(label, '') || chr(10) || 'Farm: ' || farm_id AS tooltip
FROM selection"""

# Each stored reply once, classified and parsed.
WEATHER_FIELDS_CTE = """
replies_once AS (SELECT DISTINCT * FROM weather_replies),
replies_json AS (
  SELECT *, CASE WHEN http_status = 200 AND body IS NOT NULL AND json_valid(body) THEN body END AS j
  FROM replies_once
),
weather_fields AS (
  SELECT grid_lat, grid_lon, fetched_at,
    CASE WHEN http_status IS NULL THEN 'Connection Error' WHEN http_status <> 200 THEN 'API Error'
      WHEN j IS NULL THEN 'Connection Error' ELSE 'OK' END AS weather_status,
    CASE WHEN json_type(j, '$.main.temp') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT', 'UHUGEINT')
      THEN CAST(json_extract(j, '$.main.temp') AS DOUBLE) END AS temp,
    CASE WHEN json_type(j, '$.main.humidity') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT', 'UHUGEINT')
      THEN CAST(json_extract(j, '$.main.humidity') AS DOUBLE) END AS humidity,
    CASE WHEN json_type(j, '$.weather[0].description') = 'VARCHAR'
      THEN json_extract_string(j, '$.weather[0].description') END AS description
  FROM replies_json
),
cells AS (SELECT DISTINCT grid_lat, grid_lon FROM weather_replies),
latest_reply AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY grid_lat, grid_lon ORDER BY fetched_at DESC) AS rn
    FROM weather_fields WHERE fetched_at <= TIMESTAMPTZ '2026-04-25 12:00:00+00') WHERE rn = 1
),
cell_weather AS (
  SELECT c.grid_lat, c.grid_lon, r.fetched_at, coalesce(r.weather_status, 'Connection Error') AS weather_status,
    r.temp, r.humidity, r.description
  FROM cells c LEFT JOIN latest_reply r ON r.grid_lat = c.grid_lat AND r.grid_lon = c.grid_lon
)"""

WEATHER_FIELDS_SQL = "WITH " + WEATHER_FIELDS_CTE + " SELECT * FROM weather_fields"
WEATHER_STATUS_COUNTS_SQL = "WITH " + WEATHER_FIELDS_CTE + """
SELECT grid_lat, grid_lon, CAST(timezone('UTC', fetched_at) AS DATE) AS date, weather_status, count(*) AS replies
FROM weather_fields GROUP BY ALL"""
WEATHER_METRICS_SQL = "WITH " + WEATHER_FIELDS_CTE + """
SELECT grid_lat, grid_lon, fetched_at, weather_status,
  coalesce(CAST(round(TRY_CAST(temp AS DECIMAL(18,6)), 1) AS DOUBLE), 0.0) AS temperature,
  coalesce(CAST(round(TRY_CAST(humidity AS DECIMAL(18,6)), 1) AS DOUBLE), 0.0) AS humidity,
  coalesce(description, 'N/A') AS conditions
FROM weather_fields"""
CELL_WEATHER_ASOF_SQL = "WITH " + WEATHER_FIELDS_CTE + " SELECT * FROM cell_weather"

STATUS_WEATHER_CTE = LATEST_STATUS_CTE + "," + WEATHER_FIELDS_CTE + """,
status_weather AS (
  SELECT s.*, coalesce(w.weather_status, 'Connection Error') AS weather_status, w.temp AS live_temp,
    w.humidity AS live_humidity, w.description AS conditions
  FROM latest_status s LEFT JOIN cell_weather w
    ON w.grid_lat = CAST(floor(s.lat) AS INTEGER) AND w.grid_lon = CAST(floor(s.lon) AS INTEGER)
)"""
ATTACH_WEATHER_SQL = "WITH " + STATUS_WEATHER_CTE + " SELECT * FROM status_weather"

WEATHER_REQUEST_SQL = "WITH " + LATEST_STATUS_CTE + """
SELECT lat, lon, 'weather?lat=' || CAST(lat AS VARCHAR) || '&lon=' || CAST(lon AS VARCHAR) || '&units=metric' AS request
FROM (SELECT DISTINCT lat, lon FROM latest_status WHERE lat IS NOT NULL AND lon IS NOT NULL)"""

FETCH_WEATHER_SQL = "WITH " + LATEST_STATUS_CTE + """,
replies_once AS (SELECT DISTINCT * FROM weather_replies),
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY grid_lat, grid_lon ORDER BY fetched_at DESC) AS rn
    FROM replies_once WHERE fetched_at <= TIMESTAMPTZ '2026-04-25 12:00:00+00') WHERE rn = 1
),
located AS (
  SELECT l.lat, l.lon, CASE WHEN r.grid_lat IS NULL OR r.http_status IS NULL THEN 'Connection Error'
      WHEN r.http_status <> 200 THEN 'API Error'
      WHEN r.body IS NULL OR NOT json_valid(r.body) THEN 'Connection Error' ELSE 'OK' END AS weather_status,
    r.body
  FROM (SELECT DISTINCT lat, lon FROM latest_status WHERE lat IS NOT NULL AND lon IS NOT NULL) l
  LEFT JOIN latest r ON r.grid_lat = CAST(floor(l.lat) AS INTEGER) AND r.grid_lon = CAST(floor(l.lon) AS INTEGER)
)
SELECT lat, lon, weather_status, CASE WHEN weather_status = 'OK' THEN body END AS body FROM located"""


def _one_decimal(expr: str) -> str:
    return f"coalesce(CAST(CAST(round(TRY_CAST({expr} AS DECIMAL(18,6)), 1) AS DECIMAL(18,1)) AS VARCHAR), 'N/A')"


CONTEXT_EXPR = f"""concat_ws(chr(10),
  'Farm ID: ' || coalesce(farm_id, 'N/A'),
  'Crop: ' || coalesce(label, 'N/A'),
  'Region: ' || coalesce(region, 'N/A'),
  'Latest reading temperature: ' || {_one_decimal('temperature')} || '°C',
  'Latest reading soil pH: ' || {_one_decimal('ph')},
  'Current temperature: ' || {_one_decimal("CASE WHEN weather_status = 'OK' THEN live_temp END")} || '°C',
  'Conditions: ' || coalesce(CASE WHEN weather_status = 'OK' THEN conditions END, 'N/A'),
  'Humidity: ' || {_one_decimal("CASE WHEN weather_status = 'OK' THEN live_humidity END")} || '%')"""

INSTRUCTION_TEXT = (
    "You are an expert AI Agronomist assisting farmers. Using the data provided below, "
    "provide a short, actionable 3-bullet point advice for the farmer. Focus on specific "
    "interventions based on the pH and temperature vs. historical averages."
)

PROMPTS_CTE = STATUS_WEATHER_CTE + f""",
contexts AS (SELECT farm_id, label, lat, lon, weather_status, {CONTEXT_EXPR} AS context FROM status_weather),
prompts AS (SELECT *, '{INSTRUCTION_TEXT}' || chr(10) || context AS prompt FROM contexts)"""

ADVISORY_CONTEXT_SQL = "WITH " + PROMPTS_CTE + " SELECT farm_id, label, lat, lon, context FROM contexts"
ADVISORY_PROMPT_SQL = "WITH " + PROMPTS_CTE + " SELECT farm_id, label, lat, lon, prompt FROM prompts"


LOOKUP_CTE = PROMPTS_CTE + """,
requests_once AS (SELECT DISTINCT * FROM advice_requests),
lookup AS (
  SELECT r.request_id, r.requested_at, s.*
  FROM requests_once r JOIN latest_status s ON s.farm_id = r.farm_id
  WHERE r.label IS NULL OR s.label = regexp_replace(lower(r.label), '^ +| +$', '', 'g')
)"""
FARM_LOOKUP_SQL = "WITH " + LOOKUP_CTE + " SELECT * FROM lookup"
GRADED_CTE = LOOKUP_CTE + """,
matches AS (SELECT request_id, count(*) AS n FROM lookup GROUP BY request_id),
farms AS (SELECT DISTINCT farm_id FROM latest_status),
graded AS (
  SELECT r.request_id, r.farm_id,
    CASE WHEN r.farm_id IS NULL THEN 'no_farm'
      WHEN f.farm_id IS NULL THEN 'unknown_farm'
      WHEN coalesce(m.n, 0) = 0 THEN 'unknown_crop' ELSE 'matched' END AS outcome,
    coalesce(m.n, 0) AS n
  FROM requests_once r LEFT JOIN farms f ON f.farm_id = r.farm_id LEFT JOIN matches m ON m.request_id = r.request_id
)"""
REQUEST_MATCH_REPORT_SQL = "WITH " + GRADED_CTE + """
SELECT request_id, farm_id, outcome, CASE WHEN outcome = 'matched' THEN n ELSE 0 END AS matches FROM graded"""


REGIONAL_SUMMARY_SQL = "WITH " + SELECTION_CTE + "," + WEATHER_FIELDS_CTE + f""",
joined AS (
  SELECT s.*, w.weather_status AS live_status, w.temp AS live_temp, w.humidity AS live_humidity,
    w.description AS live_description
  FROM spine_figures s LEFT JOIN cell_weather w
    ON w.grid_lat = CAST(floor(s.lat) AS INTEGER) AND w.grid_lon = CAST(floor(s.lon) AS INTEGER)
)
SELECT date, crop, mode, row_count,
  CASE WHEN mode IN ('Historical', 'Live') THEN lat END AS lat,
  CASE WHEN mode IN ('Historical', 'Live') THEN lon END AS lon,
  CASE WHEN mode IN ('Historical', 'Live') THEN coalesce(CAST(round(TRY_CAST(
    CASE WHEN mode = 'Live' THEN live_temp ELSE temperature END AS DECIMAL(18,6)), 1) AS DOUBLE), 0.0) END AS temperature,
  CASE WHEN mode IN ('Historical', 'Live') THEN coalesce(CAST(round(TRY_CAST(
    CASE WHEN mode = 'Live' THEN live_humidity ELSE humidity END AS DECIMAL(18,6)), 1) AS DOUBLE), 0.0) END AS humidity,
  CASE WHEN mode = 'Live' THEN coalesce(live_description, 'N/A')
    WHEN mode = 'Historical' THEN 'Historical Record' END AS conditions,
  CASE WHEN mode = 'Live' THEN coalesce(live_status, 'Connection Error') END AS weather_status
FROM joined"""

LATE_READING_QUARANTINE_SQL = "WITH " + READINGS_ONCE_CTE + """
SELECT * FROM (
  SELECT *, (epoch_us(sent_at) - epoch_us("timestamp")) / 3600000000.0 AS lag_hours FROM readings_once
  WHERE "timestamp" IS NOT NULL) WHERE lag_hours > 48"""

STREAM_WEATHER_LATEST_SQL = "WITH " + WEATHER_FIELDS_CTE + """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY grid_lat, grid_lon ORDER BY fetched_at DESC) AS rn FROM weather_fields)
WHERE rn = 1"""

SAMPLE_SCAN_SQL = "SELECT * FROM crop_samples"
READINGS_SQL = "SELECT * FROM farm_readings"

EXPAND_SAMPLES_SQL = """
SELECT s.*, m AS multiplier_id, 'FARM_' || CAST(m AS VARCHAR) AS farm_id
FROM crop_samples s, range(0, 500) AS t(m)"""

GOLD_BUILD_SQL = "WITH " + LATEST_STATUS_CTE + """
SELECT 'farm_daily_stats' AS table_name, count(*) AS row_count
FROM (SELECT DISTINCT farm_id, label, date FROM silver)
UNION ALL SELECT 'farm_current_status', count(*) FROM latest_status"""

FULL_REFRESH_SQL = """
WITH kept AS (
  SELECT regexp_replace(lower(label), '^ +| +$', '', 'g') AS label FROM crop_samples
  WHERE "N" IS NOT NULL AND "P" IS NOT NULL AND "K" IS NOT NULL AND ph IS NOT NULL
    AND NOT isnan(ph) AND ph >= 0 AND ph <= 14)
SELECT 'bronze' AS layer, 500 * count(*) AS row_count FROM crop_samples
UNION ALL SELECT 'silver', 500 * count(*) FROM kept
UNION ALL SELECT 'farm_daily_stats', 500 * count(DISTINCT coalesce(label, chr(0) || 'null')) FROM kept
UNION ALL SELECT 'farm_current_status', 500 * count(DISTINCT coalesce(label, chr(0) || 'null')) FROM kept"""

DASHBOARD_REFRESH_SQL = "WITH " + SELECTION_CTE + """
SELECT 'dashboard_summary' AS table_name, count(*) AS row_count FROM spine_figures
UNION ALL SELECT 'nutrient_series', count(*) FROM selection
UNION ALL SELECT 'ph_series', count(*) FROM selection
UNION ALL SELECT 'map_points', count(*) FROM selection"""

LAYER_REPORT_SQL = "WITH " + LATEST_STATUS_CTE + """,
layers AS (
  SELECT 'bronze' AS layer, label FROM farm_readings
  UNION ALL SELECT 'silver', label FROM silver
  UNION ALL SELECT 'gold', label FROM latest_status
),
counts AS (SELECT layer, label, count(*) AS label_rows FROM layers GROUP BY layer, label),
ranked AS (
  SELECT layer, label, label_rows,
    CAST(row_number() OVER (PARTITION BY layer ORDER BY label_rows DESC, label ASC NULLS FIRST) AS INTEGER) AS rank
  FROM counts
),
totals AS (SELECT layer, count(*) AS row_count FROM layers GROUP BY layer)
SELECT t.layer, 'ok' AS status, t.row_count, r.rank, r.label, r.label_rows
FROM totals t JOIN ranked r ON r.layer = t.layer WHERE r.rank <= 20"""

HISTORICAL_AVERAGES_SQL = "WITH " + DAILY_STATS_CTE + f"""
SELECT farm_id, label, days, avg_temp AS avg_temp, avg_ph AS avg_ph FROM (
  SELECT farm_id, label, count(*) AS days, avg(CASE WHEN NOT isnan(avg_temp) THEN avg_temp END) AS avg_temp,
    avg(CASE WHEN NOT isnan(avg_ph) THEN avg_ph END) AS avg_ph
  FROM daily_stats WHERE date BETWEEN DATE '2026-04-06' AND DATE '2026-04-25' GROUP BY farm_id, label)"""

STATUS_STALENESS_SQL = "WITH " + SILVER_CTE + """
SELECT farm_id, label, "timestamp", hours_since, hours_since IS NULL OR hours_since > 48 AS stale FROM (
  SELECT *, (epoch_us(TIMESTAMPTZ '2026-04-25 12:00:00+00') - epoch_us("timestamp")) / 3600000000.0 AS hours_since,
    row_number() OVER (PARTITION BY farm_id, label ORDER BY "timestamp" DESC NULLS LAST, reading_id) AS rn
  FROM silver WHERE "timestamp" IS NULL OR "timestamp" <= TIMESTAMPTZ '2026-04-25 12:00:00+00') WHERE rn = 1"""

REQUEST_BACKLOG_SQL = "WITH " + GRADED_CTE + """
SELECT CAST(timezone('UTC', r.requested_at) AS DATE) AS date, r.channel, count(*) AS requests,
  count(*) FILTER (WHERE g.outcome = 'matched') AS answerable,
  count(*) FILTER (WHERE g.outcome <> 'matched') AS unanswerable
FROM requests_once r JOIN graded g ON g.request_id = r.request_id GROUP BY ALL"""

DEVICE_OUTAGES_SQL = """
SELECT farm_id, silent_from, silent_until, (epoch_us(silent_until) - epoch_us(silent_from)) / 3600000000.0 AS hours
FROM (SELECT farm_id, lag("timestamp") OVER (PARTITION BY farm_id ORDER BY "timestamp") AS silent_from,
        "timestamp" AS silent_until
      FROM farm_readings WHERE "timestamp" IS NOT NULL)
WHERE silent_until > silent_from + INTERVAL 48 HOUR"""

NUTRIENT_LEVELS_SQL = "WITH " + DAILY_STATS_CTE + """,
soil AS (
  SELECT farm_id, label, count(*) AS days, avg(avg_n) AS n, avg(avg_p) AS p, avg(avg_k) AS k, avg(avg_ph) AS avg_ph
  FROM daily_stats WHERE date BETWEEN DATE '2026-04-06' AND DATE '2026-04-25' GROUP BY farm_id, label),
usual AS (
  SELECT regexp_replace(lower(label), '^ +| +$', '', 'g') AS name, avg("N") AS n, avg("P") AS p, avg("K") AS k,
    avg(ph) AS sample_ph
  FROM crop_samples WHERE "N" IS NOT NULL AND "P" IS NOT NULL AND "K" IS NOT NULL AND ph IS NOT NULL
    AND NOT isnan(ph) AND ph BETWEEN 0 AND 14 GROUP BY name)
SELECT s.farm_id, s.label, s.days, s.n / nullif(u.n, 0) AS n_level, s.p / nullif(u.p, 0) AS p_level,
  s.k / nullif(u.k, 0) AS k_level, s.avg_ph, u.sample_ph
FROM soil s LEFT JOIN usual u ON u.name = s.label"""

CROP_HISTORY_SQL = "WITH " + READINGS_ONCE_CTE + """
SELECT * FROM readings_once WHERE regexp_replace(lower(label), '^ +| +$', '', 'g') = 'rice'"""

# The statements above over the readings sent by the moment asked about.
_SENT_BY_AS_OF = "FROM (SELECT * FROM farm_readings WHERE sent_at <= TIMESTAMPTZ '2026-04-25 12:00:00+00')"


def _as_of(sql: str) -> str:
    return sql.replace("FROM farm_readings", _SENT_BY_AS_OF)


STALE_GOLD_SQL = "WITH " + DAILY_STATS_CTE + ", stored AS (" + _as_of(DAILY_STATS_SQL) + """)
SELECT farm_id, region, label, date, problem FROM (
  SELECT c.farm_id, c.region, c.label, c.date, CASE WHEN s.farm_id IS NULL THEN 'missing'
    WHEN """ + " OR ".join(
        f"NOT (c.{m} IS NOT DISTINCT FROM s.{m} OR coalesce(NOT isnan(c.{m}) AND NOT isnan(s.{m})"
        f" AND abs(c.{m} - s.{m}) <= 1e-9 * abs(c.{m}), false))"
        for m in ("avg_temp", "avg_humidity", "avg_ph", "avg_n", "avg_p", "avg_k")) + """ THEN 'stale' END AS problem
  FROM daily_stats c LEFT JOIN stored s ON s.farm_id = c.farm_id AND s.region = c.region
    AND s.label IS NOT DISTINCT FROM c.label AND s.date IS NOT DISTINCT FROM c.date)
WHERE problem IS NOT NULL"""

_BRIEFING_EXPR = CONTEXT_EXPR.replace("  'Current temperature: '", f"""  'Average temperature, last 20 days: ' || {_one_decimal('avg_temp_20d')} || '°C',
  'Average soil pH, last 20 days: ' || {_one_decimal('avg_ph_20d')},
  'Current temperature: '""")
FARM_BRIEFING_SQL = "WITH " + _as_of(STATUS_WEATHER_CTE) + ", means AS (" + _as_of(HISTORICAL_AVERAGES_SQL) + f"""),
contexts AS (
  SELECT farm_id, label, lat, lon, avg_temp_20d, avg_ph_20d, {_BRIEFING_EXPR} AS context
  FROM (SELECT s.*, m.avg_temp AS avg_temp_20d, m.avg_ph AS avg_ph_20d FROM status_weather s
        LEFT JOIN means m ON m.farm_id = s.farm_id AND m.label IS NOT DISTINCT FROM s.label))
SELECT *, '{INSTRUCTION_TEXT}' || chr(10) || context AS prompt FROM contexts"""

REQUEST_REPLAY_SQL = "WITH " + SILVER_CTE + "," + WEATHER_FIELDS_CTE + """,
matched AS (
  SELECT r.request_id, r.requested_at, s.farm_id, s.label, s.reading_id, s."timestamp", s.temperature, s.ph, s.lat, s.lon,
    row_number() OVER (PARTITION BY r.request_id, s.label ORDER BY s."timestamp" DESC NULLS LAST, s.reading_id) AS rn
  FROM (SELECT DISTINCT * FROM advice_requests) r JOIN silver s ON s.farm_id = r.farm_id AND s.sent_at <= r.requested_at
  WHERE r.label IS NULL OR s.label = regexp_replace(lower(r.label), '^ +| +$', '', 'g'))
SELECT m.* EXCLUDE (rn, glat, glon), coalesce(w.weather_status, 'Connection Error') AS weather_status, w.temp AS live_temp,
  w.humidity AS live_humidity, w.description AS conditions
FROM (SELECT *, CAST(floor(lat) AS INTEGER) AS glat, CAST(floor(lon) AS INTEGER) AS glon FROM matched WHERE rn = 1) m
ASOF LEFT JOIN weather_fields w ON w.grid_lat = m.glat AND w.grid_lon = m.glon AND m.requested_at >= w.fetched_at"""

INCREMENTAL_REFRESH_SQL = " UNION ALL ".join(f"""
SELECT TIMESTAMPTZ '{cutoff}+00' AS cutoff, layer, row_count FROM (
  WITH {LATEST_STATUS_CTE}
  SELECT 'bronze' AS layer, (SELECT count(DISTINCT reading_id) FROM farm_readings) AS row_count
  UNION ALL SELECT 'silver', count(*) FROM silver
  UNION ALL SELECT 'quarantine', (SELECT count(DISTINCT reading_id) FROM farm_readings) - count(*) FROM silver
  UNION ALL SELECT 'farm_daily_stats', count(*) FROM (SELECT DISTINCT farm_id, label, date FROM silver)
  UNION ALL SELECT 'farm_current_status', count(*) FROM latest_status)""".replace(
    "FROM farm_readings", f"FROM (SELECT * FROM farm_readings WHERE sent_at < TIMESTAMPTZ '{cutoff}+00')")
    for cutoff in ("2026-04-01 00:00:00", "2026-04-25 12:00:00", "2026-06-01 00:00:00"))
