-- uses: checked_records, write_notebooks
SELECT topic, partition_no, record_offset,
       CASE WHEN reason IS NOT NULL THEN 'quarantined'
            WHEN destination IS NULL THEN 'unroutable'
            ELSE 'written' END AS outcome,
       reason, destination, entry_text
FROM checked_records
LEFT JOIN write_notebooks USING (topic, partition_no, record_offset)
