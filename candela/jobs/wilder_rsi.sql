WITH RECURSIVE valid AS (
    SELECT venue, symbol, epoch_s, open, high, low, close, volume FROM minute_bars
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
),
numbered AS (
    SELECT venue, symbol, ts, close, row_number() OVER s AS rn,
           coalesce(CASE WHEN close - lag(close) OVER s > 0 THEN close - lag(close) OVER s ELSE 0 END, 0) AS gain,
           coalesce(CASE WHEN close - lag(close) OVER s < 0 THEN lag(close) OVER s - close ELSE 0 END, 0) AS loss
    FROM clean WINDOW s AS (PARTITION BY venue, symbol ORDER BY ts, open, high, low, close, volume)
),
seeded AS (
    SELECT *, avg(gain) OVER (PARTITION BY venue, symbol ORDER BY rn ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS g0,
              avg(loss) OVER (PARTITION BY venue, symbol ORDER BY rn ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS l0
    FROM numbered
),
w AS (
    SELECT venue, symbol, rn, g0 AS avg_gain, l0 AS avg_loss FROM seeded WHERE rn = 15
    UNION ALL
    SELECT s.venue, s.symbol, s.rn, (w.avg_gain * 13 + s.gain) / 14, (w.avg_loss * 13 + s.loss) / 14
    FROM w JOIN seeded s ON s.venue = w.venue AND s.symbol = w.symbol AND s.rn = w.rn + 1
)
SELECT s.venue, s.symbol, s.ts, s.close, w.avg_gain, w.avg_loss,
       CASE WHEN w.avg_gain IS NULL THEN NULL WHEN w.avg_loss > 0 THEN 100 - 100 / (1 + w.avg_gain / w.avg_loss) ELSE 100 END AS rsi_wilder_14
FROM seeded s LEFT JOIN w ON s.venue = w.venue AND s.symbol = w.symbol AND s.rn = w.rn
