-- Whole epoch seconds of each object's modification time, rounded down.
SELECT path, CAST(floor(epoch_us(modified_at) / 1000000.0) AS BIGINT) AS modified_s FROM object_listing
