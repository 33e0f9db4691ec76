WITH matched AS (
    SELECT *, regexp_extract(
        entry_text, '(?s)^\n## (.*?)\n\n\*([^\n]+)\*\n\n(Tags: #([^\n]*)\n\n)?(?:(.+)\n\n)?---\n$',
        ['title', 'stamp', 'tag_line', 'tag_text', 'content']) AS found
    FROM notebook_entries
)
SELECT entry_id, destination, found.stamp <> '' AS intact, if(intact, found, NULL) AS parts
FROM matched
