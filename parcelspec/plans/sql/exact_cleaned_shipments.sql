-- Cleaned measures are multiples of 0.005, so they return from floating point without loss.
SELECT * REPLACE (
    weight::DECIMAL(18, 3) AS weight,
    height::DECIMAL(18, 3) AS height,
    length::DECIMAL(18, 3) AS length,
    width::DECIMAL(18, 3) AS width)
FROM cleaned_shipments
