WITH polls AS (
    SELECT DISTINCT poll_id, list_id, if(json_valid(body), body, NULL) AS doc FROM task_polls
), bodies AS (
    SELECT *, coalesce(json_type(doc) = 'OBJECT' AND json_type(doc, '$.error') IS NULL
                       AND coalesce(json_type(doc, '$.items'), 'NULL') IN ('ARRAY', 'NULL'), false) AS readable
    FROM polls
), items AS (
    SELECT poll_id, list_id, unnest(range(len(elements))) AS item_no, unnest(elements) AS item
    FROM (SELECT *, json_extract(doc, '$.items[*]') AS elements FROM bodies WHERE readable)
    UNION ALL
    SELECT poll_id, list_id, -1, NULL FROM bodies WHERE NOT readable
), checked AS (
    SELECT *, if(json_type(item, '$.id') = 'VARCHAR' AND (item ->> '$.id') <> ''
                 AND coalesce(json_type(item, '$.title'), 'NULL') IN ('VARCHAR', 'NULL')
                 AND coalesce(json_type(item, '$.notes'), 'NULL') IN ('VARCHAR', 'NULL')
                 AND coalesce(json_type(item, '$.status'), 'NULL') IN ('VARCHAR', 'NULL')
                 AND coalesce(json_type(item, '$.hidden'), 'NULL') IN ('BOOLEAN', 'NULL'), item, NULL) AS task
    FROM items
)
SELECT poll_id, item_no::INT AS item_no, list_id,
       CASE WHEN item_no < 0 THEN 'bad_body' WHEN task IS NULL THEN 'bad_item' ELSE 'ok' END AS verdict,
       task ->> '$.id' AS task_id, task ->> '$.title' AS title, task ->> '$.notes' AS notes,
       task ->> '$.status' AS status, (task ->> '$.hidden')::BOOLEAN AS hidden,
       if(regexp_full_match(task ->> '$.updated', '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}Z'),
          try_strptime(replace(task ->> '$.updated', 'Z', '+00'), '%Y-%m-%dT%H:%M:%S.%g%z'), NULL) AS updated_at
FROM checked
