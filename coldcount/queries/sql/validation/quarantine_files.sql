SELECT report_rows.*, estado, reason
FROM report_rows JOIN {{file_outcomes}} USING (source_file)
WHERE estado <> 'PROCESADO'
