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
framed AS (
    SELECT venue, symbol, ts, close, list_sort(list(close) OVER last_20) AS view,
           avg(close) OVER last_20 AS sma_20, stddev_samp(close) OVER last_20 AS sd
    FROM timed
    WINDOW last_20 AS (PARTITION BY venue, symbol ORDER BY ts, open, high, low, close, volume ROWS 19 PRECEDING)
),
middles AS (
    SELECT *, view[CAST(ceil(len(view) / 2.0) AS INTEGER)] AS median_20 FROM framed
),
spreads AS (
    SELECT *, list_sort(list_transform(view, lambda x: abs(x - median_20)))[CAST(ceil(len(view) / 2.0) AS INTEGER)] AS mad_20
    FROM middles
)
SELECT venue, symbol, ts, close, median_20, mad_20, median_20 + 2 * 1.4826 * mad_20 AS median_upper,
       median_20 - 2 * 1.4826 * mad_20 AS median_lower, sma_20, sma_20 + 2 * sd AS band_upper, sma_20 - 2 * sd AS band_lower
FROM spreads
