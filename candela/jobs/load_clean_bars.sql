WITH data_lines AS (
    SELECT file_name, line_no, line, string_split(line, ',') AS fields,
           string_split(file_name, '/') AS parts
    FROM bar_csv_lines
    WHERE line_no <> 1
      AND trim(line, ' 	
') <> ''
      AND trim(line, ' 	
') <> 'Timestamp,Open,High,Low,Close,Volume'
),
parsed AS (
    SELECT file_name, line_no, line, parts[2] AS venue, parts[3] AS symbol,
           CASE WHEN regexp_matches(trim(fields[1], ' 	
'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$|^NaN$') THEN TRY_CAST(trim(fields[1], ' 	
') AS DOUBLE) END AS epoch_s,
           CASE WHEN regexp_matches(trim(fields[2], ' 	
'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$|^NaN$') THEN TRY_CAST(trim(fields[2], ' 	
') AS DOUBLE) END AS open,
           CASE WHEN regexp_matches(trim(fields[3], ' 	
'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$|^NaN$') THEN TRY_CAST(trim(fields[3], ' 	
') AS DOUBLE) END AS high,
           CASE WHEN regexp_matches(trim(fields[4], ' 	
'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$|^NaN$') THEN TRY_CAST(trim(fields[4], ' 	
') AS DOUBLE) END AS low,
           CASE WHEN regexp_matches(trim(fields[5], ' 	
'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$|^NaN$') THEN TRY_CAST(trim(fields[5], ' 	
') AS DOUBLE) END AS close,
           CASE WHEN regexp_matches(trim(fields[6], ' 	
'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$|^NaN$') THEN TRY_CAST(trim(fields[6], ' 	
') AS DOUBLE) END AS volume,
           CASE WHEN len(fields) < 6 THEN 'short_row'
                WHEN NOT (coalesce(regexp_matches(trim(fields[1], ' 	
'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$|^NaN$'), false)
                      AND coalesce(regexp_matches(trim(fields[2], ' 	
'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$|^NaN$'), false)
                      AND coalesce(regexp_matches(trim(fields[3], ' 	
'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$|^NaN$'), false)
                      AND coalesce(regexp_matches(trim(fields[4], ' 	
'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$|^NaN$'), false)
                      AND coalesce(regexp_matches(trim(fields[5], ' 	
'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$|^NaN$'), false)
                      AND coalesce(regexp_matches(trim(fields[6], ' 	
'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$|^NaN$'), false)) THEN 'bad_number'
           END AS reason
    FROM data_lines
),
valid AS (
    SELECT venue, symbol, epoch_s, open, high, low, close, volume FROM parsed
    WHERE isfinite(epoch_s)
      AND open > 0 AND isfinite(open) AND high > 0 AND isfinite(high)
      AND low > 0 AND isfinite(low) AND close > 0 AND isfinite(close)
      AND volume > 0 AND isfinite(volume)
),
price_stats AS (
    SELECT venue, symbol, avg(close) AS m, stddev_samp(close) AS s, max(close) AS mx
    FROM valid GROUP BY venue, symbol
),
kept AS (
    SELECT v.* FROM valid v JOIN price_stats p USING (venue, symbol)
    WHERE p.s IS NULL OR p.s = 0 OR v.close >= p.m - 5 * p.s OR v.close >= 0.95 * p.mx
),
timed AS (
    SELECT venue, symbol, make_timestamp(CAST(trunc(epoch_s) AS BIGINT) * 1000000) AS ts,
           open, high, low, close, volume
    FROM kept
),
clean AS (
    SELECT venue, symbol, ts, open, high, low, close, volume,
           CAST(year(ts) AS INTEGER) AS year, CAST(month(ts) AS INTEGER) AS month,
           CAST(day(ts) AS INTEGER) AS day, CAST(hour(ts) AS INTEGER) AS hour,
           CAST(dayofweek(ts) + 1 AS INTEGER) AS day_of_week,
           (close - open) / open AS bar_return, (high - low) / open AS bar_range,
           ln(volume + 1) AS log_volume
    FROM timed
)
SELECT venue, symbol, ts, open, high, low, close, volume, year, month, day, hour, day_of_week, bar_return, bar_range, log_volume FROM clean
