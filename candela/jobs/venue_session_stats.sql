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
SELECT venue, CAST(ts AT TIME ZONE 'UTC' AT TIME ZONE time_zone AS DATE) AS local_day,
       regexp_extract(symbol, '[^-]*$') AS quote_asset, count(*) AS n_bars, count(DISTINCT symbol) AS n_symbols,
       sum(close * volume) AS turnover
FROM timed JOIN venues USING (venue) GROUP BY ALL
