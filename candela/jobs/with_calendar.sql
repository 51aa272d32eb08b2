WITH t AS (
    SELECT venue, symbol, CASE WHEN isfinite(epoch_s) THEN make_timestamp(CAST(trunc(epoch_s) AS BIGINT) * 1000000) END AS ts, open, high, low, close, volume, received_at FROM minute_bars
)
SELECT *, CAST(year(ts) AS INTEGER) AS year, CAST(month(ts) AS INTEGER) AS month,
       CAST(day(ts) AS INTEGER) AS day, CAST(hour(ts) AS INTEGER) AS hour,
       CAST(dayofweek(ts) + 1 AS INTEGER) AS day_of_week
FROM t
