-- Rows, valid rows, new places and plain re-insertions per ship_locations batch.
SELECT s.batch_id, COUNT(*)::BIGINT AS rows,
       COUNT(*) FILTER (WHERE city IS NOT NULL AND state IS NOT NULL AND region IS NOT NULL)::BIGINT AS valid_rows,
       COALESCE((SELECT COUNT(*) FROM dim_location d WHERE d.batch_id = s.batch_id), 0)::BIGINT AS new_places,
       COUNT(*) FILTER (WHERE city IS NOT NULL AND state IS NOT NULL AND region IS NOT NULL)::BIGINT AS plain_inserts
FROM ship_locations s GROUP BY s.batch_id
