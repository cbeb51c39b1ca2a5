"""DuckDB reference queries for :mod:`lapwise.plans.weather`, run against the input tables."""

FORECAST_SLOTS = r"""
SELECT payload_id, (place - 1)::INT AS slot_index, weather_site, fetched_at,
       CASE WHEN regexp_full_match(slot ->> '$.dt_txt', '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
            THEN try_strptime(slot ->> '$.dt_txt', '%Y-%m-%d %H:%M:%S') END AS slot_ts,
       CASE WHEN json_type(slot, '$.pop') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            THEN (slot ->> '$.pop')::DOUBLE END AS pop,
       CASE WHEN json_type(slot, '$.main.temp') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            THEN (slot ->> '$.main.temp')::DOUBLE END AS temp_c
FROM (
    SELECT payload_id, weather_site, fetched_at,
           unnest(slots) AS slot, generate_subscripts(slots, 1) AS place
    FROM (
        SELECT *, CASE WHEN json_valid(payload) THEN json_extract(payload, '$.list[*]') END AS slots
        FROM forecast_payloads
    )
)
"""

FORECAST_AT = f"""
SELECT race_id, payload_id IS NOT NULL AS forecast_matched, payload_id, pop, temp_c,
       coalesce(pop, 0) AS rain, 100 * rain AS rain_pct, coalesce(temp_c, 20) AS temperature,
       rain >= 0.75 AS is_wet
FROM calendar LEFT JOIN ({FORECAST_SLOTS}) slots
    ON slots.weather_site = calendar.weather_site AND slot_ts = race_ts AND fetched_at <= race_ts
QUALIFY row_number() OVER (
    PARTITION BY race_id ORDER BY fetched_at DESC, payload_id DESC, slot_index
) = 1
"""

INTERPOLATED_RACE_WEATHER = f"""
WITH usable AS (
    SELECT race_id, epoch_us(slot_ts) - epoch_us(race_ts) AS offset_us, pop, temp_c
    FROM calendar JOIN ({FORECAST_SLOTS}) USING (weather_site)
    WHERE fetched_at <= race_ts AND pop IS NOT NULL AND temp_c IS NOT NULL
      AND slot_ts > race_ts - INTERVAL 3 HOUR AND slot_ts < race_ts + INTERVAL 3 HOUR
    QUALIFY row_number() OVER (
        PARTITION BY race_id, sign(offset_us)
        ORDER BY abs(offset_us), fetched_at DESC, payload_id DESC, slot_index
    ) = 1
), around AS (
    SELECT race_id, hit, early, late, -early.offset_us / (late.offset_us - early.offset_us) AS part,
           CASE WHEN hit.pop IS NOT NULL THEN 'exact'
                WHEN early.pop IS NOT NULL AND late.pop IS NOT NULL THEN 'interpolated'
                WHEN early.pop IS NOT NULL OR late.pop IS NOT NULL THEN 'nearest'
                ELSE 'none' END AS basis
    FROM calendar
    LEFT JOIN (FROM usable WHERE offset_us = 0) hit USING (race_id)
    LEFT JOIN (FROM usable WHERE offset_us < 0) early USING (race_id)
    LEFT JOIN (FROM usable WHERE offset_us > 0) late USING (race_id)
)
SELECT race_id, basis,
       coalesce(hit.pop, (1 - part) * early.pop + part * late.pop, early.pop, late.pop) AS rain,
       coalesce(
           hit.temp_c, (1 - part) * early.temp_c + part * late.temp_c, early.temp_c, late.temp_c
       ) AS temp_c
FROM around
"""

FORECAST_DRIFT_BY_LEAD = f"""
WITH forecasts AS (
    SELECT * FROM ({FORECAST_SLOTS})
    WHERE fetched_at <= slot_ts AND pop IS NOT NULL AND temp_c IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY payload_id, slot_ts ORDER BY slot_index) = 1
), final AS (
    SELECT * FROM forecasts
    QUALIFY row_number() OVER (
        PARTITION BY weather_site, slot_ts ORDER BY fetched_at DESC, payload_id DESC
    ) = 1
)
SELECT ((epoch_us(slot_ts) - epoch_us(early.fetched_at)) // 86400000000)::INT AS lead_days,
       count(*) AS n_forecasts,
       avg(abs(early.pop - final.pop)) AS mean_pop_change,
       avg(abs(early.temp_c - final.temp_c)) AS mean_temp_change_c,
       count(*) FILTER ((early.pop >= 0.75) <> (final.pop >= 0.75)) AS n_wet_flips
FROM forecasts early JOIN final USING (weather_site, slot_ts)
WHERE early.fetched_at < final.fetched_at
GROUP BY ALL
"""

RAIN_SHARES = """
SELECT race_id, count(*) FILTER (compound IN ('INTERMEDIATE', 'WET')) / count(*) AS rain_share
FROM laps WHERE session_type = 'R' AND lap_time_ms IS NOT NULL
GROUP BY ALL
"""

RAIN_THRESHOLD_BACKTEST = f"""
SELECT threshold_pct::INT AS threshold_pct,
       count(*) FILTER (was_wet AND rain >= threshold_pct / 100) AS n_hits,
       count(*) FILTER (was_wet) - n_hits AS n_misses,
       count(*) FILTER (NOT was_wet AND rain >= threshold_pct / 100) AS n_false_alarms,
       count(*) FILTER (NOT was_wet) - n_false_alarms AS n_correct_dry,
       count(*) FILTER (was_wet AND pop IS NULL) AS n_misses_unforecast,
       n_hits / nullif(n_hits + n_misses, 0) AS hit_rate,
       n_false_alarms / nullif(n_false_alarms + n_correct_dry, 0) AS false_alarm_rate
FROM range(5, 101, 5) thresholds(threshold_pct) LEFT JOIN (
    SELECT *, rain_share > 0.5 AS was_wet FROM ({FORECAST_AT}) JOIN ({RAIN_SHARES}) USING (race_id)
) ON true
GROUP BY 1
"""
