-- uses: checked_export_records
SELECT DISTINCT numbers[2] AS comment_id, numbers[3] AS submission_id, fields[4] AS content,
    numbers[5] AS score, fields[6] AS timestamp_init, fields[7] AS submission_weekday,
    numbers[8]::INT AS submission_length, fields[9] AS comment_body, numbers[10] AS comment_score,
    fields[11] AS timestamp_comment, numbers[12]::INT AS comment_length
FROM checked_export_records WHERE reason IS NULL
