WITH r AS (
    SELECT venue, symbol, epoch_s, open, high, low, close, volume, received_at,
           CASE WHEN epoch_s IS NULL OR NOT isfinite(epoch_s) THEN 'bad_time'
                WHEN open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL OR volume IS NULL THEN 'missing_value'
                WHEN NOT (isfinite(open) AND isfinite(high) AND isfinite(low) AND isfinite(close) AND isfinite(volume)) THEN 'not_finite'
                WHEN open <= 0 OR high <= 0 OR low <= 0 OR close <= 0 OR volume <= 0 THEN 'non_positive'
           END AS reason
    FROM minute_bars
)
SELECT * FROM r WHERE reason IS NOT NULL
