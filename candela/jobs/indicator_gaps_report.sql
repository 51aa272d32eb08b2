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
gaps AS (
    SELECT *, ts - lag(ts) OVER series > INTERVAL 1 HOUR AS gap, row_number() OVER series AS pos
    FROM timed WINDOW series AS (PARTITION BY venue, symbol ORDER BY ts, open, high, low, close, volume)
),
since AS (
    SELECT *, pos - max(CASE WHEN gap THEN pos END) OVER (PARTITION BY venue, symbol ORDER BY pos) AS n FROM gaps
)
SELECT venue, symbol, count(*) AS n_rows,
       count(*) FILTER (n <= 5) AS gap_sma_7,
       count(*) FILTER (n <= 10) AS gap_sma_12,
       count(*) FILTER (n <= 12) AS gap_sma_14,
       count(*) FILTER (n <= 18) AS gap_sma_20,
       count(*) FILTER (n <= 24) AS gap_sma_26,
       count(*) FILTER (n <= 28) AS gap_sma_30,
       count(*) FILTER (n <= 88) AS gap_sma_90,
       count(*) FILTER (n <= 32) AS gap_macd_signal,
       count(*) FILTER (n <= 13) AS gap_rsi_14,
       count(*) FILTER (n <= 29) AS gap_rsi_30
FROM since GROUP BY venue, symbol
