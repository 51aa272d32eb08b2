SELECT venue, symbol, CASE WHEN isfinite(epoch_s) THEN make_timestamp(CAST(trunc(epoch_s) AS BIGINT) * 1000000) END AS ts,
       open, high, low, close, volume, received_at
FROM minute_bars
