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
peaks AS (
    SELECT *, row_number() OVER series AS pos, max(close) OVER series AS peak
    FROM timed WINDOW series AS (PARTITION BY venue, symbol ORDER BY ts, open, high, low, close, volume ROWS UNBOUNDED PRECEDING)
),
worst AS (
    SELECT *, (peak - close) / peak AS fall FROM peaks
    QUALIFY row_number() OVER (PARTITION BY venue, symbol ORDER BY (peak - close) / peak DESC, pos) = 1
)
SELECT w.venue, w.symbol, w.fall AS max_drawdown, min(p.ts) FILTER (p.close = w.peak) AS peak_ts, w.peak AS peak_close,
       w.ts AS trough_ts, w.close AS trough_close,
       min(p.ts) FILTER (p.close >= w.peak AND p.pos > w.pos AND w.fall > 0) AS recovered_ts
FROM worst w JOIN peaks p USING (venue, symbol)
GROUP BY w.venue, w.symbol, w.fall, w.peak, w.ts, w.close
