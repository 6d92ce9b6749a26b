SELECT submission_id, annotation_no::INT AS annotation_no, a.span_begin, a.span_end, a.result
FROM (
    SELECT submission_id, generate_subscripts(annotations, 1) AS annotation_no,
        unnest(annotations) AS a
    FROM post_labels
)
UNION ALL
SELECT submission_id, 0, NULL, NULL, NULL FROM post_labels WHERE coalesce(len(annotations), 0) = 0
