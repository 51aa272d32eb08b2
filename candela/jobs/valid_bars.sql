SELECT venue, symbol, epoch_s, open, high, low, close, volume, received_at FROM minute_bars
WHERE open > 0 AND high > 0 AND low > 0 AND close > 0 AND volume > 0
