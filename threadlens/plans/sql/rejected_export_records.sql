-- uses: checked_export_records
SELECT record_id, file_name, record_no, reason FROM checked_export_records WHERE reason IS NOT NULL
