-- uses: samples
SELECT * EXCLUDE (ms, true_height, time_us) REPLACE (
        nullif(nullif(height_cm, -100), 999.9) AS height_cm,
        nullif(nullif(bottom_range_cm, -100), 999.9) AS bottom_range_cm,
        nullif(nullif(front_range_cm, -100), 999.9) AS front_range_cm,
        nullif(color_front, 'Unknown') AS color_front,
        nullif(color_back, 'Unknown') AS color_back
    ),
    (len(list_filter([height_cm, bottom_range_cm, front_range_cm], lambda d: d IN (-100, 999.9)))
        + len(list_filter([color_front, color_back], lambda c: c = 'Unknown')))::INTEGER AS masked_count
FROM samples
