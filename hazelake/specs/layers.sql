{feed}bronze AS (
    SELECT
        *,
        {instant:ts} AS ts_ts,
        {instant:ingested_at} AS ingested_at_ts,
        ts_ts::DATE AS event_date,
        coalesce(
            ts_ts IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL AND value BETWEEN 0 AND 1000,
            false
        ) AS is_usable
    FROM {feed}raw
),
{feed}usable AS (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, ts_ts) AS window_start
    FROM {feed}bronze
    WHERE is_usable
),
{feed}silver AS (
    SELECT * FROM {feed}usable
    QUALIFY row_number() OVER (
        PARTITION BY location_id, ts_ts
        ORDER BY ingested_at_ts DESC NULLS LAST, message_id DESC, from_topic DESC
    ) = 1
),
{feed}gold AS (
    SELECT
        event_date,
        location_id,
        window_start,
        window_start + INTERVAL 15 MINUTE AS window_end,
        avg(value) AS pm25_avg,
        count(*) AS samples
    FROM {feed}silver
    WHERE parameter_id = 2
    GROUP BY ALL
),
{feed}served AS (
    SELECT * FROM {feed}gold WHERE location_id IS NOT NULL
),
{feed}daily AS (
    SELECT
        location_id,
        event_date AS date,
        avg(pm25_avg) AS pm25_daily_avg,
        sum(samples)::INTEGER AS samples
    FROM {feed}served
    GROUP BY ALL
),
{feed}latest AS (
    SELECT location_id, window_start AS last_seen, pm25_avg, samples::INTEGER AS samples
    FROM {feed}served
    QUALIFY window_start = max(window_start) OVER (PARTITION BY location_id)
),
{feed}shown AS (
    SELECT * FROM {feed}gold
    WHERE pm25_avg <= 500
        AND window_start >= (SELECT max(window_start) - INTERVAL 365 DAY FROM {feed}gold)
),
{feed}shown_daily AS (
    SELECT
        location_id,
        event_date AS date,
        avg(pm25_avg) AS pm25_daily_avg,
        sum(samples)::BIGINT AS intervals
    FROM {feed}shown
    WHERE location_id IS NOT NULL
    GROUP BY ALL
),
{feed}shown_last_24h AS (
    SELECT * FROM {feed}shown
    WHERE window_start >= (SELECT max(window_start) - INTERVAL 24 HOUR FROM {feed}shown)
),
{feed}best_covered AS (
    SELECT * FROM {feed}shown
    WHERE location_id IN (
        SELECT location_id FROM {feed}shown
        WHERE location_id IS NOT NULL
        GROUP BY ALL
        ORDER BY count(*) DESC, location_id
        LIMIT 12
    )
),
{feed}positions AS (
    SELECT location_id, lat, lon, ts_ts AS last_seen
    FROM {feed}silver
    WHERE location_id IS NOT NULL
    QUALIFY ts_ts = max(ts_ts) OVER (PARTITION BY location_id)
),
{feed}leaderboard AS (
    SELECT
        location_id,
        count(*) FILTER (pm25_daily_avg > 15) AS who_exceed_days,
        count(*) FILTER (pm25_daily_avg > 35) AS epa_exceed_days,
        avg(pm25_daily_avg) AS avg_pm25,
        count(*) AS days
    FROM {feed}shown_daily
    WHERE date >= (SELECT max(event_date) - 30 FROM {feed}shown)
    GROUP BY ALL
)
