-- The outcomes of the files that the next run attempts.
SELECT * FROM {{file_outcomes}} WHERE source_file IN (SELECT source_file FROM {{pending_files}})
