-- uses: parsed_entries
WITH entries AS (
    SELECT entry_id, destination AS old_destination,
           if(parts.tag_line = '', '_default', string_split(parts.tag_text, ', #')[1]) AS category
    FROM parsed_entries
)
SELECT entry_id, e.category, old_destination, coalesce(nullif(r.destination, ''), old_destination) AS destination,
       coalesce(nullif(r.destination, '') <> old_destination, false) AS moved
FROM entries e
LEFT JOIN routes own ON own.category = e.category
LEFT JOIN routes r ON r.category = coalesce(own.category, '_default') AND e.category IS NOT NULL
