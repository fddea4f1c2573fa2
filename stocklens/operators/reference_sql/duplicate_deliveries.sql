-- Capture ids delivered more than once.
SELECT capture_id, count(*) AS n_copies FROM captures GROUP BY capture_id HAVING count(*) >= 2
