WITH valid AS (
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
daily AS (
    SELECT venue, symbol, CAST(ts AS DATE) AS day, arg_max(close, (ts, open, high, low, close, volume)) AS close
    FROM clean GROUP BY venue, symbol, CAST(ts AS DATE)
),
ret AS (
    SELECT venue, symbol, day, close / lag(close) OVER (PARTITION BY venue, symbol ORDER BY day) - 1 AS r FROM daily
),
r AS (SELECT * FROM ret WHERE r IS NOT NULL),
p AS (
    SELECT a.venue AS venue_a, a.symbol AS symbol_a, b.venue AS venue_b, b.symbol AS symbol_b, a.r AS x, b.r AS y
    FROM r a JOIN r b ON a.day = b.day AND (a.venue < b.venue OR (a.venue = b.venue AND a.symbol < b.symbol))
)
SELECT venue_a, symbol_a, venue_b, symbol_b, count(*) AS n_days,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
FROM p GROUP BY ALL HAVING count(*) >= 30
