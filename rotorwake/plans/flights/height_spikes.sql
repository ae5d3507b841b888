-- uses: samples
SELECT flight_id, elapsed_s, height_cm, median(height_cm) OVER around AS median_cm, count(*) OVER around AS neighbours
FROM samples
WHERE true_height IS NOT NULL
WINDOW around AS (PARTITION BY flight_id ORDER BY ms RANGE BETWEEN 2500 PRECEDING AND 2500 FOLLOWING)
QUALIFY neighbours >= 5 AND round(abs(height_cm - median_cm), 3) > 30
