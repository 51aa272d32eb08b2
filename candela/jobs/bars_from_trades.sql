WITH valid_trades AS (
    SELECT *, date_trunc('minute', traded_at) AS minute FROM trades
    WHERE price > 0 AND isfinite(price) AND size > 0 AND isfinite(size)
)
SELECT venue, symbol, minute, arg_min(price, (traded_at, price, size)) AS open, max(price) AS high, min(price) AS low,
       arg_max(price, (traded_at, price, size)) AS close, sum(size) AS volume, count(*) AS n_trades,
       coalesce(sum(size) FILTER (side = 'buy'), 0) AS buy_volume, sum(price * size) / sum(size) AS vwap
FROM valid_trades GROUP BY venue, symbol, minute
