-- uses: exact_measurements
SELECT * REPLACE (amount::VARCHAR::DOUBLE AS amount) FROM exact_measurements
