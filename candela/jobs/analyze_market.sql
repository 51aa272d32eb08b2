WITH valid AS (
    SELECT venue, symbol, epoch_s, open, high, low, close, volume FROM minute_bars
    WHERE isfinite(epoch_s)
      AND open > 0 AND isfinite(open) AND high > 0 AND isfinite(high)
      AND low > 0 AND isfinite(low) AND close > 0 AND isfinite(close)
      AND volume > 0 AND isfinite(volume)
),
price_stats AS (
    SELECT venue, symbol, avg(close) AS m, stddev_samp(close) AS s, max(close) AS mx
    FROM valid GROUP BY venue, symbol
),
kept AS (
    SELECT v.* FROM valid v JOIN price_stats p USING (venue, symbol)
    WHERE p.s IS NULL OR p.s = 0 OR v.close >= p.m - 5 * p.s OR v.close >= 0.95 * p.mx
),
timed AS (
    SELECT venue, symbol, make_timestamp(CAST(trunc(epoch_s) AS BIGINT) * 1000000) AS ts,
           open, high, low, close, volume
    FROM kept
),
clean AS (
    SELECT venue, symbol, ts, open, high, low, close, volume,
           CAST(year(ts) AS INTEGER) AS year, CAST(month(ts) AS INTEGER) AS month,
           CAST(day(ts) AS INTEGER) AS day, CAST(hour(ts) AS INTEGER) AS hour,
           CAST(dayofweek(ts) + 1 AS INTEGER) AS day_of_week,
           (close - open) / open AS bar_return, (high - low) / open AS bar_range,
           ln(volume + 1) AS log_volume
    FROM timed
),
w1 AS (
    SELECT *,
           row_number() OVER s AS rn,
           avg(close) OVER (s ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS sma_7,
           avg(close) OVER (s ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS sma_12,
           avg(close) OVER (s ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS sma_14,
           avg(close) OVER (s ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS sma_20,
           avg(close) OVER (s ROWS BETWEEN 25 PRECEDING AND CURRENT ROW) AS sma_26,
           avg(close) OVER (s ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS sma_30,
           avg(close) OVER (s ROWS BETWEEN 89 PRECEDING AND CURRENT ROW) AS sma_90,
           stddev_samp(close) OVER (s ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS stddev_20,
           close - lag(close) OVER s AS chg
    FROM clean
    WINDOW s AS (PARTITION BY venue, symbol ORDER BY ts, open, high, low, close, volume)
),
w2 AS (
    SELECT *, sma_12 - sma_26 AS macd,
           CASE WHEN chg > 0 THEN chg ELSE 0 END AS gain,
           CASE WHEN chg < 0 THEN -chg ELSE 0 END AS loss
    FROM w1
),
w3 AS (
    SELECT *,
           avg(macd) OVER (r ROWS BETWEEN 8 PRECEDING AND CURRENT ROW) AS macd_signal,
           avg(gain) OVER (r ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS g14, avg(loss) OVER (r ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS l14,
           avg(gain) OVER (r ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS g30, avg(loss) OVER (r ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS l30
    FROM w2
    WINDOW r AS (PARTITION BY venue, symbol ORDER BY rn)
),
indicators AS (
    SELECT venue, symbol, ts, open, high, low, close, volume, year, month, day, hour, day_of_week, bar_return, bar_range, log_volume,
           sma_7, sma_12, sma_14, sma_20, sma_26, sma_30, sma_90, stddev_20,
           sma_20 + 2 * stddev_20 AS band_upper, sma_20 - 2 * stddev_20 AS band_lower,
           macd, macd_signal, macd - macd_signal AS macd_hist,
           CASE WHEN l14 > 0 THEN 100 - 100 / (1 + g14 / l14) ELSE 100 END AS rsi_14,
           CASE WHEN l30 > 0 THEN 100 - 100 / (1 + g30 / l30) ELSE 100 END AS rsi_30,
           rn
    FROM w3
),
counts AS (
    SELECT 1 AS k, 'yearly_stats' AS dataset, (SELECT count(*) FROM (SELECT DISTINCT venue, symbol, year FROM clean)) AS n_rows
    UNION ALL SELECT 2, 'monthly_stats', (SELECT count(*) FROM (SELECT DISTINCT venue, symbol, month FROM clean))
    UNION ALL SELECT 3, 'daily_stats', (SELECT count(*) FROM (SELECT DISTINCT venue, symbol, day_of_week FROM clean))
    UNION ALL SELECT 4, 'yearly_volatility', (SELECT count(*) FROM (SELECT DISTINCT venue, symbol, year FROM clean))
    UNION ALL SELECT 5, 'volume_by_day', (SELECT count(*) FROM (SELECT DISTINCT venue, symbol, day_of_week FROM clean))
    UNION ALL SELECT 6, 'volume_price_correlation', (SELECT count(*) FROM (SELECT DISTINCT venue, symbol FROM clean))
    UNION ALL SELECT 7, 'latest_data_with_indicators',
        (SELECT count(*) FROM indicators i JOIN (SELECT venue, symbol, count(*) AS n FROM indicators GROUP BY venue, symbol) c
           USING (venue, symbol) WHERE i.rn > c.n - 1000)
)
SELECT dataset, CAST(n_rows AS BIGINT) AS n_rows, CASE WHEN n_rows > 0 THEN 'OK' ELSE 'EMPTY' END AS status
FROM counts
