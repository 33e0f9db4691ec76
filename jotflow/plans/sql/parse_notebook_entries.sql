-- uses: parsed_entries
SELECT entry_id, destination, intact, parts.title AS title, parts.stamp AS note_ts,
       replace(parts.tag_text, ', #', ',') AS tags, parts.content AS content
FROM parsed_entries
