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
)
SELECT venue, symbol, ts, close, volume,
       sum(close * volume) OVER last_7 / sum(volume) OVER last_7 AS vwap_7,
       sum(close * volume) OVER last_12 / sum(volume) OVER last_12 AS vwap_12,
       sum(close * volume) OVER last_14 / sum(volume) OVER last_14 AS vwap_14,
       sum(close * volume) OVER last_20 / sum(volume) OVER last_20 AS vwap_20,
       sum(close * volume) OVER last_26 / sum(volume) OVER last_26 AS vwap_26,
       sum(close * volume) OVER last_30 / sum(volume) OVER last_30 AS vwap_30,
       sum(close * volume) OVER last_90 / sum(volume) OVER last_90 AS vwap_90
FROM timed
WINDOW last_7 AS (PARTITION BY venue, symbol ORDER BY ts, open, high, low, close, volume ROWS 6 PRECEDING),
       last_12 AS (PARTITION BY venue, symbol ORDER BY ts, open, high, low, close, volume ROWS 11 PRECEDING),
       last_14 AS (PARTITION BY venue, symbol ORDER BY ts, open, high, low, close, volume ROWS 13 PRECEDING),
       last_20 AS (PARTITION BY venue, symbol ORDER BY ts, open, high, low, close, volume ROWS 19 PRECEDING),
       last_26 AS (PARTITION BY venue, symbol ORDER BY ts, open, high, low, close, volume ROWS 25 PRECEDING),
       last_30 AS (PARTITION BY venue, symbol ORDER BY ts, open, high, low, close, volume ROWS 29 PRECEDING),
       last_90 AS (PARTITION BY venue, symbol ORDER BY ts, open, high, low, close, volume ROWS 89 PRECEDING)
