WITH valid AS (
    SELECT * FROM minute_bars WHERE isfinite(epoch_s)
      AND open > 0 AND isfinite(open) AND high > 0 AND isfinite(high)
      AND low > 0 AND isfinite(low) AND close > 0 AND isfinite(close)
      AND volume > 0 AND isfinite(volume)
)
SELECT venue, symbol, min(close) AS min_price, max(close) AS max_price, avg(close) AS avg_price,
       stddev_samp(close) AS std_price, count(*) AS n_rows,
       avg(close) - 5 * stddev_samp(close) AS lower_bound
FROM valid GROUP BY venue, symbol
