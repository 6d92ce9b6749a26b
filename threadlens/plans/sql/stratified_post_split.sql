SELECT submission_id, sentiment AS label,
    CASE WHEN row_number() OVER (
        PARTITION BY sentiment ORDER BY md5('42:' || submission_id::VARCHAR), submission_id
    ) <= (count(*) OVER (PARTITION BY sentiment) + 4) // 5 THEN 'test' ELSE 'train' END AS side
FROM post_labels
WHERE sentiment IN ('negative', 'neutral', 'positive')
    AND submission_id IN (SELECT submission_id FROM threads)
