-- uses: run_day, document_entries
SELECT e.* EXCLUDE (valid) FROM document_entries e JOIN run_day ON observation_date = day WHERE valid
