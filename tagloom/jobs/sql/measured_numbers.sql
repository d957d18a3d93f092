-- Each distinct body measurement, with its value as an exact number if it is one.
SELECT DISTINCT *,
       try_cast(regexp_extract(value, '^ *-?\d{1,14}(\.\d{1,6})? *$') AS DECIMAL(20, 6)) AS number
FROM body_measurements
