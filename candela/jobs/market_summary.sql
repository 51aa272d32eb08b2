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
yearly AS (SELECT venue, symbol, year, avg(close) AS p FROM clean GROUP BY venue, symbol, year),
lyp AS (SELECT venue, symbol, max(year) AS latest_year, arg_max(p, year) AS latest_year_avg_price FROM yearly GROUP BY venue, symbol),
ext AS (SELECT venue, symbol, max(close) AS overall_max, min(close) AS overall_min FROM clean GROUP BY venue, symbol),
m AS (SELECT venue, symbol, month, avg(close) AS p FROM clean GROUP BY venue, symbol, month),
b AS (SELECT venue, symbol, month, p, row_number() OVER (PARTITION BY venue, symbol ORDER BY p DESC, month) AS rb,
             row_number() OVER (PARTITION BY venue, symbol ORDER BY p ASC, month) AS rw FROM m),
bw AS (SELECT b1.venue, b1.symbol, b1.month AS best_month, b1.p AS best_avg_price, b2.month AS worst_month, b2.p AS worst_avg_price
       FROM b b1 JOIN b b2 ON b1.venue = b2.venue AND b1.symbol = b2.symbol AND b1.rb = 1 AND b2.rw = 1),
yv AS (SELECT venue, symbol, year, 100 * stddev_samp(close) / avg(close) AS v FROM clean GROUP BY venue, symbol, year),
vs AS (SELECT venue, symbol, avg(v) AS avg_yearly_volatility, max(v) AS max_yearly_volatility FROM yv GROUP BY venue, symbol),
vstats AS (
    SELECT venue, symbol, avg(volume) AS mean_v, stddev_samp(volume) AS sd_v FROM clean GROUP BY venue, symbol
),
bounds AS (
    SELECT venue, symbol, sd_v, greatest(0.0, mean_v - 3 * sd_v) AS lower, mean_v + 3 * sd_v AS upper FROM vstats
),
inside AS (
    SELECT c.* FROM clean c JOIN bounds b USING (venue, symbol)
    WHERE b.sd_v IS NULL OR b.sd_v = 0 OR (c.volume >= b.lower AND c.volume <= b.upper)
),
corr AS (
    SELECT venue, symbol,
           CASE WHEN stddev_samp(volume) > 0 AND stddev_samp(close) > 0 THEN corr(volume, close) END AS correlation
    FROM inside GROUP BY venue, symbol
),
n AS (SELECT venue, symbol, count(*) AS n FROM indicators GROUP BY venue, symbol),
snap AS (
    SELECT i.venue, i.symbol, ts AS latest_ts, close AS latest_close, rsi_14, macd, macd_signal, band_upper, sma_20, band_lower
    FROM indicators i JOIN n USING (venue, symbol) WHERE i.rn = n.n
)
SELECT s.venue, s.symbol, latest_year, latest_year_avg_price, overall_max, overall_min,
       best_month, best_avg_price, worst_month, worst_avg_price, avg_yearly_volatility, max_yearly_volatility,
       correlation, latest_ts, latest_close, rsi_14, macd, macd_signal, band_upper, sma_20, band_lower
FROM (SELECT DISTINCT venue, symbol FROM clean) s
LEFT JOIN lyp USING (venue, symbol) LEFT JOIN ext USING (venue, symbol) LEFT JOIN bw USING (venue, symbol)
LEFT JOIN vs USING (venue, symbol) LEFT JOIN corr USING (venue, symbol) LEFT JOIN snap USING (venue, symbol)
