SELECT entry_id, destination, note_id, count(*) OVER copies - 1 AS removed,
       (sum(strlen(entry_text)) OVER copies - strlen(entry_text))::BIGINT AS bytes_removed
FROM notebook_entries
WINDOW copies AS (PARTITION BY destination, note_id, if(note_id IS NULL, entry_text, NULL))
QUALIFY row_number() OVER (copies ORDER BY written_at, entry_id) = 1
