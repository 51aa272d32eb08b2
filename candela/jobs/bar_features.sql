SELECT venue, symbol, epoch_s, open, high, low, close, volume, received_at,
       CASE WHEN open = 0 THEN NULL ELSE (close - open) / open END AS bar_return,
       CASE WHEN open = 0 THEN NULL ELSE (high - low) / open END AS bar_range,
       CASE WHEN volume + 1 > 0 OR isnan(volume) THEN ln(volume + 1) END AS log_volume
FROM minute_bars
