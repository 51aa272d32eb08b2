WITH data_lines AS (
    SELECT file_name, line_no, line, string_split(line, ',') AS fields,
           string_split(file_name, '/') AS parts
    FROM bar_csv_lines
    WHERE line_no <> 1
      AND trim(line, ' 	
') <> ''
      AND trim(line, ' 	
') <> 'Timestamp,Open,High,Low,Close,Volume'
),
parsed AS (
    SELECT file_name, line_no, line, parts[2] AS venue, parts[3] AS symbol,
           CASE WHEN regexp_matches(trim(fields[1], ' 	
'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$|^NaN$') THEN TRY_CAST(trim(fields[1], ' 	
') AS DOUBLE) END AS epoch_s,
           CASE WHEN regexp_matches(trim(fields[2], ' 	
'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$|^NaN$') THEN TRY_CAST(trim(fields[2], ' 	
') AS DOUBLE) END AS open,
           CASE WHEN regexp_matches(trim(fields[3], ' 	
'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$|^NaN$') THEN TRY_CAST(trim(fields[3], ' 	
') AS DOUBLE) END AS high,
           CASE WHEN regexp_matches(trim(fields[4], ' 	
'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$|^NaN$') THEN TRY_CAST(trim(fields[4], ' 	
') AS DOUBLE) END AS low,
           CASE WHEN regexp_matches(trim(fields[5], ' 	
'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$|^NaN$') THEN TRY_CAST(trim(fields[5], ' 	
') AS DOUBLE) END AS close,
           CASE WHEN regexp_matches(trim(fields[6], ' 	
'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$|^NaN$') THEN TRY_CAST(trim(fields[6], ' 	
') AS DOUBLE) END AS volume,
           CASE WHEN len(fields) < 6 THEN 'short_row'
                WHEN NOT (coalesce(regexp_matches(trim(fields[1], ' 	
'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$|^NaN$'), false)
                      AND coalesce(regexp_matches(trim(fields[2], ' 	
'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$|^NaN$'), false)
                      AND coalesce(regexp_matches(trim(fields[3], ' 	
'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$|^NaN$'), false)
                      AND coalesce(regexp_matches(trim(fields[4], ' 	
'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$|^NaN$'), false)
                      AND coalesce(regexp_matches(trim(fields[5], ' 	
'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$|^NaN$'), false)
                      AND coalesce(regexp_matches(trim(fields[6], ' 	
'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$|^NaN$'), false)) THEN 'bad_number'
           END AS reason
    FROM data_lines
)
SELECT file_name, line_no, line, reason FROM parsed WHERE reason IS NOT NULL
