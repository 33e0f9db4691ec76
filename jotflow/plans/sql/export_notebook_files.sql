-- uses: write_notebooks
WITH entries AS (
    SELECT 1 AS part, * FROM notebook_entries
    UNION ALL BY NAME
    SELECT 2 AS part, * FROM write_notebooks
)
SELECT destination, row_number() OVER notebook AS entry_no,
       (sum(strlen(entry_text)) OVER notebook - strlen(entry_text))::BIGINT AS start_byte,
       strlen(entry_text) AS entry_bytes, md5(entry_text) AS entry_md5
FROM entries
WINDOW notebook AS (PARTITION BY destination ORDER BY part, written_at, entry_id, topic, partition_no, record_offset)
