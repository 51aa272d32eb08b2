WITH versions AS (
    SELECT venue, symbol, make_timestamp(CAST(trunc(epoch_s) AS BIGINT) * 1000000) AS ts, open, high, low, close, volume,
           row_number() OVER (
               PARTITION BY venue, symbol, CAST(trunc(epoch_s) AS BIGINT)
               ORDER BY received_at DESC, close DESC NULLS LAST, volume DESC NULLS LAST, open DESC NULLS LAST,
                        high DESC NULLS LAST, low DESC NULLS LAST) AS place
    FROM minute_bars WHERE isfinite(epoch_s)
),
feed AS (
    SELECT venue, symbol, date_trunc('minute', ts) AS minute, open, high, low, close, volume,
           row_number() OVER (PARTITION BY venue, symbol, date_trunc('minute', ts) ORDER BY ts DESC) AS latest
    FROM versions
    WHERE place = 1 AND isfinite(open) AND open > 0 AND isfinite(high) AND high > 0 AND isfinite(low) AND low > 0
      AND isfinite(close) AND close > 0 AND isfinite(volume) AND volume > 0
),
rebuilt AS (
    SELECT venue, symbol, date_trunc('minute', traded_at) AS minute,
           first(price ORDER BY traded_at, price, size) AS open, max(price) AS high, min(price) AS low,
           last(price ORDER BY traded_at, price, size) AS close, sum(size) AS volume
    FROM trades WHERE isfinite(price) AND price > 0 AND isfinite(size) AND size > 0 GROUP BY ALL
),
both_sides AS (
    SELECT coalesce(f.venue, t.venue) AS venue, coalesce(f.symbol, t.symbol) AS symbol, coalesce(f.minute, t.minute) AS minute,
           f, t,
           t.minute IS NOT NULL AND (f.minute IS NULL OR abs(f.open - t.open) > 0.1 * t.open OR abs(f.high - t.high) > 0.1 * t.high
                                     OR abs(f.low - t.low) > 0.1 * t.low OR abs(f.close - t.close) > 0.1 * t.close) AS rebuild
    FROM (SELECT * FROM feed WHERE latest = 1) f
    FULL JOIN rebuilt t ON f.venue = t.venue AND f.symbol = t.symbol AND f.minute = t.minute
)
SELECT venue, symbol, minute,
       CASE WHEN rebuild THEN t.open ELSE f.open END AS open, CASE WHEN rebuild THEN t.high ELSE f.high END AS high,
       CASE WHEN rebuild THEN t.low ELSE f.low END AS low, CASE WHEN rebuild THEN t.close ELSE f.close END AS close,
       CASE WHEN rebuild THEN t.volume ELSE f.volume END AS volume, CASE WHEN rebuild THEN 'trades' ELSE 'feed' END AS source
FROM both_sides
