WITH d AS (
    SELECT venue, symbol, epoch_s, open, high, low, close, volume, received_at, count(*) AS copies FROM minute_bars GROUP BY ALL
),
f AS (
    SELECT *, CASE WHEN isfinite(epoch_s) THEN make_timestamp(CAST(trunc(epoch_s) AS BIGINT) * 1000000) END AS ts,
           CASE WHEN coalesce(isfinite(epoch_s) AND open > 0 AND isfinite(open) AND high > 0 AND isfinite(high) AND low > 0 AND isfinite(low) AND close > 0 AND isfinite(close) AND volume > 0 AND isfinite(volume), false) THEN 0 ELSE 1 END AS inv,
           CASE WHEN volume = 0 THEN 1 ELSE 0 END AS zv,
           CASE WHEN high < low THEN 1 ELSE 0 END AS hbl,
           CASE WHEN isfinite(epoch_s) AND epoch_s <> floor(epoch_s) THEN 1 ELSE 0 END AS frac,
           CASE WHEN isfinite(epoch_s) AND epoch_us(received_at) / 1e6 > epoch_s + 3660 THEN 1 ELSE 0 END AS late
    FROM d
),
s AS (
    SELECT venue, symbol, ts, sum(copies) AS n, count(*) AS nd,
           sum(inv * copies) AS inv, sum(zv * copies) AS zv, sum(hbl * copies) AS hbl,
           sum(frac * copies) AS frac, sum(late * copies) AS late
    FROM f GROUP BY venue, symbol, ts
)
SELECT venue, symbol, CAST(sum(n) AS BIGINT) AS n_rows, CAST(sum(n) - sum(nd) AS BIGINT) AS n_exact_repeats,
       CAST(count(*) FILTER (WHERE ts IS NOT NULL AND nd >= 2) AS BIGINT) AS n_resent_seconds,
       CAST(sum(inv) AS BIGINT) AS n_invalid, CAST(sum(zv) AS BIGINT) AS n_zero_volume,
       CAST(sum(hbl) AS BIGINT) AS n_high_below_low, CAST(sum(frac) AS BIGINT) AS n_fractional_time,
       CAST(sum(late) AS BIGINT) AS n_late
FROM s GROUP BY venue, symbol
