WITH valid AS (
    SELECT venue, symbol, traded_at, price, size, side,
           lag(traded_at) OVER series AS at_before, lag(price) OVER series AS price_before,
           row_number() OVER series AS pos
    FROM trades WHERE isfinite(price) AND price > 0 AND isfinite(size) AND size > 0
    WINDOW series AS (PARTITION BY venue, symbol ORDER BY traded_at, price, size)
),
numbered AS (
    SELECT *, count_if(at_before IS NULL OR traded_at > at_before + INTERVAL 10 SECOND)
              OVER (PARTITION BY venue, symbol ORDER BY pos) AS burst
    FROM valid
)
SELECT venue, symbol, min(traded_at) AS start_at, max(traded_at) AS end_at, count(*) AS n_trades, sum(size) AS volume,
       sum(CASE WHEN side = 'buy' THEN size ELSE 0 END) AS buy_volume,
       arg_max(price, pos) / first(price_before ORDER BY pos) - 1 AS price_effect
FROM numbered GROUP BY venue, symbol, burst
