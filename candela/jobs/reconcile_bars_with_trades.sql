WITH valid_trades AS (
    SELECT *, date_trunc('minute', traded_at) AS minute FROM trades
    WHERE price > 0 AND isfinite(price) AND size > 0 AND isfinite(size)
),
rebuilt AS (
SELECT venue, symbol, minute, arg_min(price, (traded_at, price, size)) AS open, max(price) AS high, min(price) AS low,
       arg_max(price, (traded_at, price, size)) AS close, sum(size) AS volume, count(*) AS n_trades,
       coalesce(sum(size) FILTER (side = 'buy'), 0) AS buy_volume, sum(price * size) / sum(size) AS vwap
FROM valid_trades GROUP BY venue, symbol, minute
),
versions AS (
WITH t AS (
    SELECT venue, symbol, CASE WHEN isfinite(epoch_s) THEN make_timestamp(CAST(trunc(epoch_s) AS BIGINT) * 1000000) END AS ts, open, high, low, close, volume, received_at
    FROM minute_bars WHERE isfinite(epoch_s)
),
r AS (
    SELECT *, row_number() OVER (
        PARTITION BY venue, symbol, ts
        ORDER BY received_at DESC, close DESC NULLS LAST, volume DESC NULLS LAST,
                 open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST) AS k
    FROM t
)
SELECT venue, symbol, ts, open, high, low, close, volume, received_at FROM r WHERE k = 1
),
feed AS (
    SELECT *, date_trunc('minute', ts) AS minute FROM versions
    WHERE isfinite(open) AND isfinite(high) AND isfinite(low) AND isfinite(close) AND isfinite(volume)
      AND date_trunc('minute', ts) BETWEEN (SELECT min(minute) FROM rebuilt) AND (SELECT max(minute) FROM rebuilt)
    QUALIFY row_number() OVER (PARTITION BY venue, symbol, date_trunc('minute', ts) ORDER BY ts DESC) = 1
)
SELECT venue, symbol, minute,
       CASE WHEN f.close IS NULL THEN 'no_feed_bar' WHEN t.close IS NULL THEN 'no_trades'
            WHEN abs(f.open - t.open) > 1e-9 * t.open OR abs(f.high - t.high) > 1e-9 * t.high
              OR abs(f.low - t.low) > 1e-9 * t.low OR abs(f.close - t.close) > 1e-9 * t.close THEN 'price_differs'
            WHEN abs(f.volume - t.volume) > 0.001 * t.volume THEN 'volume_differs' ELSE 'match' END AS status,
       f.close AS feed_close, t.close AS trades_close, f.volume AS feed_volume, t.volume AS trades_volume
FROM feed f FULL JOIN rebuilt t USING (venue, symbol, minute)
