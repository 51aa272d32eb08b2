WITH versions AS (
    SELECT venue, symbol, make_timestamp(CAST(trunc(epoch_s) AS BIGINT) * 1000000) AS ts, open, high, low, close, volume,
           row_number() OVER (
               PARTITION BY venue, symbol, CAST(trunc(epoch_s) AS BIGINT)
               ORDER BY received_at DESC, close DESC NULLS LAST, volume DESC NULLS LAST, open DESC NULLS LAST,
                        high DESC NULLS LAST, low DESC NULLS LAST) AS place
    FROM minute_bars WHERE isfinite(epoch_s)
),
bars AS (
    SELECT venue, symbol, ts, open, close, CAST(sign(close - open) AS INTEGER) AS way,
           row_number() OVER series AS pos
    FROM versions
    WHERE place = 1 AND isfinite(open) AND open > 0 AND isfinite(high) AND high > 0 AND isfinite(low) AND low > 0
      AND isfinite(close) AND close > 0 AND isfinite(volume) AND volume > 0
    WINDOW series AS (PARTITION BY venue, symbol ORDER BY ts)
),
marked AS (
    SELECT *, way IS DISTINCT FROM lag(way) OVER (PARTITION BY venue, symbol ORDER BY ts) AS begins FROM bars
),
runs AS (
    SELECT *, lead(pos) OVER series AS next_pos, lead(way) OVER series AS next_way, lead(ts) OVER series AS next_ts,
           lead(close) OVER series AS next_close
    FROM marked WHERE begins
    WINDOW series AS (PARTITION BY venue, symbol ORDER BY ts)
)
SELECT venue, symbol, CASE WHEN way < 0 THEN 'up' ELSE 'down' END AS pattern, ts AS start_ts, next_ts AS end_ts,
       next_pos - pos AS n_bars, open AS first_open, next_close AS last_close
FROM runs
WHERE way <> 0 AND next_way = -way AND next_pos - pos >= 3 AND next_way * (next_close - open) > 0
