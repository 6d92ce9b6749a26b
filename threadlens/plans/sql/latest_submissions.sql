-- The latest fetch of every post of the dump.
SELECT * FROM submissions
QUALIFY row_number() OVER (PARTITION BY submission_id ORDER BY retrieved_at DESC) = 1
