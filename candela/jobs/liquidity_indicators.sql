WITH valid_trades AS (
    SELECT *, date_trunc('minute', traded_at) AS minute FROM trades
    WHERE price > 0 AND isfinite(price) AND size > 0 AND isfinite(size)
),
in_force AS (
    SELECT venue, symbol, quoted_at, bid, ask FROM quotes
    WHERE isfinite(bid) AND isfinite(ask) AND bid > 0 AND bid <= ask
    QUALIFY row_number() OVER (PARTITION BY venue, symbol, quoted_at ORDER BY bid DESC, ask) = 1
),
quoted AS (
    SELECT t.venue, t.symbol, t.minute, t.price, q.bid, q.ask, (q.bid + q.ask) / 2 AS mid
    FROM valid_trades t ASOF LEFT JOIN in_force q
      ON t.venue = q.venue AND t.symbol = q.symbol AND t.traded_at >= q.quoted_at
),
minutes AS (
    SELECT venue, symbol, minute, count(*) AS n_trades, avg((ask - bid) / mid) AS quoted_spread,
           avg(2 * abs(price - mid) / mid) AS effective_spread
    FROM quoted GROUP BY venue, symbol, minute
)
SELECT *, avg(n_trades) OVER recent AS trades_20, avg(effective_spread) OVER recent AS effective_spread_20
FROM minutes WINDOW recent AS (PARTITION BY venue, symbol ORDER BY minute ROWS 19 PRECEDING)
