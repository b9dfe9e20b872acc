-- Steps that the other statements in this folder build on. All timestamps are in UTC.
-- printf rounds a double by its exact value, halves to even, which round() does not.
WITH

-- JSON. DuckDB also accepts a comma before a closing bracket, so that is ruled out separately.
message_texts AS (SELECT *, try(decode(msg_value)) AS text FROM sensor_messages),
file_lines AS (
    SELECT feed, file_name, line_no, regexp_replace(line_text, '^\s+|\s+$', '', 'g') AS text
    FROM (SELECT 'weather' AS feed, * FROM weather_lines UNION ALL SELECT 'pm', * FROM pm_lines)
),
data_file_lines AS (
    SELECT output_root, line_text AS text
    FROM result_lines
    WHERE regexp_matches(file_path, '(^|/)part-[^/]*$')
),
object_texts AS (
    SELECT text
    FROM (
        SELECT text FROM message_texts
        UNION SELECT text FROM file_lines
        UNION SELECT text FROM data_file_lines
    )
    WHERE json_valid(text)
        AND regexp_matches(text, '^\s*\{')
        AND NOT regexp_matches(regexp_replace(text, '"([^"\\]|\\.)*"', '0', 'g'), ',\s*[\]}]')
),
members AS (
    SELECT text, key, arg_max({
        'type': CASE
            WHEN type IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN 'number'
            WHEN type = 'VARCHAR' THEN 'string'
            ELSE lower(type)
        END,
        'content': value ->> '$'
    }, id) AS member
    FROM object_texts, json_each(text)
    GROUP BY text, key
),
objects AS (
    SELECT
        text,
        map_from_entries(list((key, member.type)) FILTER (key IS NOT NULL)) AS types,
        map_from_entries(list((key, member.content)) FILTER (key IS NOT NULL)) AS contents,
        map_from_entries(list((key, member.content)) FILTER (member.type = 'string')) AS strings,
        map_from_entries(list((key, member.content)) FILTER (member.type = 'number')) AS numbers,
        map_from_entries(list((key, CASE
            WHEN member.type = 'boolean' THEN (member.content = 'true')::DOUBLE
            WHEN regexp_full_match(member.content, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
                THEN try_cast(member.content AS DOUBLE)
        END)) FILTER (key IS NOT NULL)) AS measures
    FROM object_texts LEFT JOIN members USING (text)
    GROUP BY text
),

-- Messages, from the broker's log and from publishing the gateway files.
published AS (
    SELECT
        feed,
        if(feed = 'weather', 'weather-sensors', 'particulate-matter') AS topic,
        if(types['sensor_id'] IS NULL, feed || '_sensor', nullif(contents['sensor_id'], '')) AS msg_key,
        text
    FROM file_lines JOIN objects USING (text)
),
typed_messages AS (
    SELECT
        *,
        CASE topic WHEN 'weather-sensors' THEN 'weather' WHEN 'particulate-matter' THEN 'pm' END AS feed,
        if(feed = 'weather', 'temperature', 'pm2_5') AS name_a,
        if(feed = 'weather', 'humidity', 'pm10') AS name_b,
        measures[name_a] AS a,
        measures[name_b] AS b,
        contents['sensor_id'] AS sensor_id,
        strings['timestamp'] AS timestamp_text,
        regexp_extract(
            timestamp_text,
            '^(\d{4}-\d\d-\d\d)(?:[T ]((?:[01]\d|2[0-3]):\d\d(?::\d\d(?:\.\d+)?)?)(?:Z|([+-]\d\d:\d\d))?)?$',
            ['day', 'clock', 'zone']
        ) AS parts,
        try_cast(trim(parts['day'] || ' ' || left(parts['clock'], 15)) AS TIMESTAMP)
            - coalesce(try_cast(nullif(ltrim(parts['zone'], '+'), '') || ':00' AS INTERVAL), INTERVAL 0 HOUR)
            AS event_time
    FROM (
        SELECT 'log' AS origin, * FROM message_texts
        UNION ALL BY NAME
        SELECT 'files' AS origin, topic, text, encode(text) AS msg_value, 0 AS batch_id FROM published
    ) LEFT JOIN (SELECT *, true AS is_object FROM objects) USING (text)
),
inspected AS (
    SELECT
        *,
        strftime(time_bucket(INTERVAL 10 SECOND, event_time), '%Y-%m-%dT%H:%M:%SZ') AS window_start,
        CASE
            WHEN feed IS NULL THEN 'unknown_topic'
            WHEN msg_value IS NULL THEN 'no_value'
            WHEN is_object IS NULL THEN 'not_json_object'
            WHEN (types['sensor_id'] || types['timestamp'] || types[name_a] || types[name_b]) IS NULL
                THEN 'missing_field'
            WHEN (abs(a) < 1e19 AND abs(b) < 1e19) IS NOT TRUE THEN 'bad_measure'
            WHEN event_time IS NULL THEN 'bad_timestamp'
        END AS reason
    FROM typed_messages
),
logged AS (
    SELECT * REPLACE (make_timestamp(epoch_us(arrived_at)) AS arrived_at)
    FROM inspected
    WHERE origin = 'log'
),
accepted AS (SELECT * FROM logged WHERE reason IS NULL),

-- Stored readings of both feeds, with each feed's measures as a and b.
stored AS (
    SELECT
        feed, sensor_id, temperature AS a, humidity AS b,
        make_timestamp(epoch_us(event_time)) AS event_time,
        make_timestamp(epoch_us(received_at)) AS received_at,
        (epoch_us(received_at) - epoch_us(event_time)) / 1e6 AS delay
    FROM (SELECT 'weather' AS feed, * FROM weather_readings UNION ALL SELECT 'pm', * FROM pm_readings)
),
measured AS (
    SELECT *, date_trunc('hour', event_time) AS hour_start, event_time::DATE AS reading_date
    FROM stored LEFT JOIN sensors USING (sensor_id) LEFT JOIN sites USING (site_id)
    WHERE event_time IS NOT NULL AND isfinite(a) AND isfinite(b)
),
identified AS (SELECT * FROM measured WHERE sensor_id IS NOT NULL),
live AS (SELECT * FROM identified WHERE abs(delay) <= 3600),
levels (level, above, up_to) AS (
    VALUES
        ('good', '-inf'::DOUBLE, 12::DOUBLE),
        ('moderate', 12, 35.4),
        ('unhealthy_sensitive', 35.4, 55.4),
        ('unhealthy', 55.4, 'inf'::DOUBLE)
),

-- Network-wide windows. A scope is a set of readings and a way of cutting it into batches.
scoped_readings AS (
    SELECT if(origin = 'log', 'batches', 'files') AS scope, batch_id, feed, event_time, a, b
    FROM inspected WHERE reason IS NULL
    UNION ALL SELECT 'whole log', 0, feed, event_time, a, b FROM accepted
    UNION ALL SELECT 'on time', 0, feed, event_time, a, b FROM accepted
    WHERE epoch(arrived_at - time_bucket(INTERVAL 10 SECOND, event_time)) BETWEEN -60 AND 70
    UNION ALL SELECT 'days', reading_date - DATE '1970-01-01', feed, event_time, a, b FROM measured
),
feed_windows AS (
    SELECT
        scope, batch_id, feed,
        strftime(time_bucket(INTERVAL 10 SECOND, event_time), '%Y-%m-%dT%H:%M:%SZ') AS window_start,
        printf('%.3f', sum(a::DECIMAL(38, 9))::DOUBLE / count(*))::DOUBLE AS avg_a,
        printf('%.3f', sum(b::DECIMAL(38, 9))::DOUBLE / count(*))::DOUBLE AS avg_b,
        printf('%.3f', sum(printf('%.3f', a + 0.05::DOUBLE * b)::DECIMAL(38, 9))::DOUBLE / count(*))::DOUBLE
            AS avg_index,
        count(*) AS n
    FROM scoped_readings
    GROUP BY ALL
),
paired_windows AS (
    SELECT
        scope, batch_id, window_start,
        w.avg_a AS avg_temperature, w.avg_b AS avg_humidity,
        w.avg_index AS avg_temperature_humidity_index,
        p.avg_a AS avg_pm2_5, p.avg_b AS avg_pm10,
        coalesce(w.n, 0) AS weather_record_count, coalesce(p.n, 0) AS pm_record_count
    FROM (FROM feed_windows WHERE feed = 'weather') w
    FULL JOIN (FROM feed_windows WHERE feed = 'pm') p USING (scope, batch_id, window_start)
),
aligned AS (SELECT * FROM paired_windows WHERE weather_record_count > 0 AND pm_record_count > 0),
correlated AS (
    SELECT *, CASE
        WHEN min(avg_temperature) OVER batch < max(avg_temperature) OVER batch
            AND min(avg_pm2_5) OVER batch < max(avg_pm2_5) OVER batch
        THEN printf('%.4f', corr(avg_temperature, avg_pm2_5) OVER batch)::DOUBLE
    END AS temperature_pm25_correlation
    FROM aligned
    WINDOW batch AS (PARTITION BY scope, batch_id)
),
main_output AS (
    SELECT * EXCLUDE (scope), 'single_node' AS execution_mode FROM correlated WHERE scope = 'batches'
),

-- Sites.
hourly_weather AS (
    SELECT site_id, hour_start, count(*) AS weather_count, avg(a) AS temperature, avg(b) AS humidity
    FROM measured WHERE feed = 'weather' AND site_id IS NOT NULL GROUP BY ALL
),
hourly_pm AS (
    SELECT site_id, hour_start, count(*) AS pm_count, avg(a) AS pm2_5, avg(b) AS pm10
    FROM measured WHERE feed = 'pm' AND site_id IS NOT NULL GROUP BY ALL
),
site_hours AS (SELECT * FROM hourly_weather JOIN hourly_pm USING (site_id, hour_start)),
site_hour_values AS (
    UNPIVOT site_hours ON temperature, humidity, pm2_5, pm10 INTO NAME measure VALUE value
),
mapped_days AS (
    SELECT site_id, reading_date, latitude, longitude, avg(a) AS day_pm2_5
    FROM measured WHERE feed = 'pm' AND abs(latitude) <= 80 AND abs(longitude) <= 180 GROUP BY ALL
),
neighbouring_days AS (
    SELECT reading_date, s.site_id, o.site_id AS other_id, o.day_pm2_5 AS other_pm2_5
    FROM mapped_days s JOIN mapped_days o USING (reading_date)
    WHERE s.site_id <> o.site_id AND 2 * 6371 * asin(sqrt(least(1,
        sin(radians(s.latitude - o.latitude) / 2) ^ 2
        + cos(radians(s.latitude)) * cos(radians(o.latitude))
            * sin(radians(s.longitude - o.longitude) / 2) ^ 2
    ))) <= 5
),

-- Past runs.
records AS (
    SELECT
        output_root,
        try_cast(regexp_extract(numbers['batch_id'], '^-?\d+$') AS BIGINT) AS batch_id,
        strings['window_start'] AS window_start,
        numbers['avg_temperature']::DOUBLE AS avg_temperature,
        numbers['avg_humidity']::DOUBLE AS avg_humidity,
        numbers['avg_temperature_humidity_index']::DOUBLE AS avg_temperature_humidity_index,
        numbers['avg_pm2_5']::DOUBLE AS avg_pm2_5,
        numbers['avg_pm10']::DOUBLE AS avg_pm10,
        try_cast(regexp_extract(numbers['weather_record_count'], '^-?\d+$') AS BIGINT) AS weather_record_count,
        try_cast(regexp_extract(numbers['pm_record_count'], '^-?\d+$') AS BIGINT) AS pm_record_count,
        numbers['temperature_pm25_correlation']::DOUBLE AS temperature_pm25_correlation,
        strings['execution_mode'] AS execution_mode,
        try_cast(regexp_extract(numbers['spark_partitions'], '^-?\d+$') AS INTEGER) AS spark_partitions
    FROM data_file_lines JOIN objects USING (text)
),
described_runs AS (
    SELECT
        output_root,
        coalesce(string_agg(DISTINCT execution_mode, ', ' ORDER BY execution_mode), '')
            AS execution_modes_found,
        count(*) AS output_records,
        count(DISTINCT batch_id) AS batches,
        count(DISTINCT window_start) AS unique_windows,
        min(window_start) AS first_window,
        max(window_start) AS last_window,
        printf('%.4f', sum(r)::DOUBLE / count(r))::DOUBLE AS avg_correlation
    FROM (SELECT *, try_cast(temperature_pm25_correlation AS DECIMAL(38, 9)) AS r FROM records)
    GROUP BY output_root
),
summaries AS (
    SELECT
        comparison_id, execution_name,
        coalesce(execution_modes_found, '') AS execution_modes_found,
        coalesce(output_records, 0) AS output_records,
        coalesce(batches, 0) AS batches,
        coalesce(unique_windows, 0) AS unique_windows,
        first_window, last_window, avg_correlation,
        nullif(seconds, 0) AS elapsed_seconds,
        CASE WHEN seconds > 0 AND isfinite(seconds)
            THEN nullif(printf('%.3f', output_records / seconds)::DOUBLE, 0)
        END AS throughput_records_per_second
    FROM (
        SELECT comparison_id, 'single_node', single_root, single_seconds FROM run_comparisons
        UNION ALL
        SELECT comparison_id, 'distributed_4_workers', distributed_root, distributed_seconds
        FROM run_comparisons
    ) AS compared (comparison_id, execution_name, output_root, seconds)
    LEFT JOIN described_runs USING (output_root)
),
speedups AS (
    SELECT
        comparison_id,
        s.output_records AS single_records,
        d.output_records AS distributed_records,
        s.throughput_records_per_second AS single_throughput,
        d.throughput_records_per_second AS distributed_throughput,
        printf('%.3f', distributed_throughput / single_throughput)::DOUBLE AS speedup
    FROM summaries s JOIN summaries d USING (comparison_id)
    WHERE s.execution_name = 'single_node' AND d.execution_name <> 'single_node'
),
merged_records AS (
    SELECT
        output_root, window_start,
        sum(COLUMNS('avg_[th].*') * weather_record_count) / sum(weather_record_count) AS '\0',
        sum(COLUMNS('avg_pm.*') * pm_record_count) / sum(pm_record_count) AS '\0',
        sum(weather_record_count)::BIGINT AS weather_record_count,
        sum(pm_record_count)::BIGINT AS pm_record_count,
        count(*) AS partial_rows
    FROM (
        SELECT DISTINCT * EXCLUDE (temperature_pm25_correlation, execution_mode, spark_partitions)
        FROM records
        WHERE COLUMNS('avg_|window_start') IS NOT NULL AND COLUMNS('record_count') > 0
    )
    GROUP BY output_root, window_start
)
