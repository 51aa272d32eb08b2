WITH valid AS (
    SELECT epoch_s, open, high, low, close, volume FROM minute_bars
    WHERE symbol = 'KVA-USD' AND isfinite(epoch_s)
      AND open > 0 AND isfinite(open) AND high > 0 AND isfinite(high)
      AND low > 0 AND isfinite(low) AND close > 0 AND isfinite(close)
      AND volume > 0 AND isfinite(volume)
),
price_stats AS (
    SELECT avg(close) AS m, stddev_samp(close) AS s, max(close) AS mx
    FROM valid
),
kept AS (
    SELECT v.* FROM valid v CROSS JOIN price_stats p
    WHERE p.s IS NULL OR p.s = 0 OR v.close >= p.m - 5 * p.s OR v.close >= 0.95 * p.mx
),
timed AS (
    SELECT make_timestamp(CAST(trunc(epoch_s) AS BIGINT) * 1000000) AS ts,
           open, high, low, close, volume
    FROM kept
),
clean AS (
    SELECT ts, open, high, low, close, volume,
           CAST(year(ts) AS INTEGER) AS year, CAST(month(ts) AS INTEGER) AS month,
           CAST(day(ts) AS INTEGER) AS day, CAST(hour(ts) AS INTEGER) AS hour,
           CAST(dayofweek(ts) + 1 AS INTEGER) AS day_of_week,
           (close - open) / open AS bar_return, (high - low) / open AS bar_range,
           ln(volume + 1) AS log_volume
    FROM timed
),
bounds AS (SELECT avg(volume) AS m, stddev_samp(volume) AS s FROM clean),
inside AS (
    SELECT clean.* FROM clean CROSS JOIN bounds WHERE s IS NULL OR s = 0 OR volume BETWEEN greatest(0, m - 3 * s) AND m + 3 * s
),
figures AS (
    SELECT 'yearly_stats' AS dataset, year AS period, 'avg_price' AS metric, CAST(avg(close) AS DOUBLE) AS value FROM clean GROUP BY year
    UNION ALL
    SELECT 'yearly_stats' AS dataset, year AS period, 'avg_volume' AS metric, CAST(avg(volume) AS DOUBLE) AS value FROM clean GROUP BY year
    UNION ALL
    SELECT 'yearly_stats' AS dataset, year AS period, 'max_price' AS metric, CAST(max(close) AS DOUBLE) AS value FROM clean GROUP BY year
    UNION ALL
    SELECT 'yearly_stats' AS dataset, year AS period, 'min_price' AS metric, CAST(min(close) AS DOUBLE) AS value FROM clean GROUP BY year
    UNION ALL
    SELECT 'monthly_stats' AS dataset, month AS period, 'avg_price' AS metric, CAST(avg(close) AS DOUBLE) AS value FROM clean GROUP BY month
    UNION ALL
    SELECT 'monthly_stats' AS dataset, month AS period, 'avg_volume' AS metric, CAST(avg(volume) AS DOUBLE) AS value FROM clean GROUP BY month
    UNION ALL
    SELECT 'daily_stats' AS dataset, day_of_week AS period, 'avg_price' AS metric, CAST(avg(close) AS DOUBLE) AS value FROM clean GROUP BY day_of_week
    UNION ALL
    SELECT 'daily_stats' AS dataset, day_of_week AS period, 'avg_volume' AS metric, CAST(avg(volume) AS DOUBLE) AS value FROM clean GROUP BY day_of_week
    UNION ALL
    SELECT 'yearly_volatility' AS dataset, year AS period, 'yearly_volatility' AS metric, CAST(100 * stddev_samp(close) / avg(close) AS DOUBLE) AS value FROM clean GROUP BY year
    UNION ALL
    SELECT 'volume_by_day' AS dataset, day_of_week AS period, 'total_volume' AS metric, CAST(sum(volume) AS DOUBLE) AS value FROM clean GROUP BY day_of_week
    UNION ALL
    SELECT 'volume_by_day' AS dataset, day_of_week AS period, 'avg_volume' AS metric, CAST(avg(volume) AS DOUBLE) AS value FROM clean GROUP BY day_of_week
    UNION ALL
    SELECT 'volume_by_day' AS dataset, day_of_week AS period, 'n_rows' AS metric, CAST(count(*) AS DOUBLE) AS value FROM clean GROUP BY day_of_week
    UNION ALL
    SELECT 'volume_price_correlation' AS dataset, 0 AS period, 'correlation' AS metric, CAST(corr(volume, close) AS DOUBLE) AS value FROM inside
)
SELECT dataset, period, metric, value FROM figures
