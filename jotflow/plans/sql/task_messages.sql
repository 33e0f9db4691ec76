-- uses: scan_open_tasks, load_task_responses, select_task_list
-- The producer's message and outcome for the tasks of the export, and for those first seen in a poll.
WITH candidates AS (
    SELECT 'export' AS origin, task_id, account_id, NULL AS poll_id, title, notes, ingest_ts
    FROM scan_open_tasks
    UNION ALL
    SELECT 'poll', task_id, account_id, poll_id, title, notes, fetched_at
    FROM load_task_responses
    JOIN (SELECT DISTINCT poll_id, fetched_at FROM task_polls) USING (poll_id)
    JOIN select_task_list ON list_id = inbox_id
    WHERE verdict = 'ok' AND status IS DISTINCT FROM 'completed' AND hidden IS NOT TRUE
    QUALIFY row_number() OVER (PARTITION BY task_id ORDER BY fetched_at, poll_id, item_no) = 1
), parsed AS (
    SELECT * EXCLUDE (title, notes),
           [lower(tag) FOR tag IN regexp_extract_all(concat(title, ' ', notes), '#([\pL\pN_]+)', 1)] AS tag_list,
           regexp_replace(
               regexp_replace(concat(title, ' ', notes), '[\t-\r\x1c-\x1f\x85\pZ]*#[\pL\pN_]+', '', 'g'),
               '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g') AS clean_text,
           regexp_replace(
               coalesce(notes, ''), '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g') AS content
    FROM candidates
), notes AS (
    SELECT *, coalesce(nullif(clean_text, ''), 'Untitled') AS title, coalesce(tag_list[1], '_default') AS category,
           strftime(make_timestamp(epoch_us(ingest_ts)), '%Y-%m-%dT%H:%M:%S.%f+00:00') AS note_ts
    FROM parsed
), escaped AS (
    SELECT *, list_transform([title, content, category, task_id] || tag_list, lambda s: concat('"', array_to_string(
        list_transform(regexp_extract_all(s, '(?s)[ !#-\[\]-~]+|.'), lambda c: CASE
            WHEN c IN ('"', '\') THEN '\' || c
            WHEN unicode(c) BETWEEN 32 AND 126 THEN c
            WHEN unicode(c) IN (8, 9, 10, 12, 13) THEN '\' || substr('btn.fr', unicode(c) - 7, 1)
            WHEN unicode(c) < 65536 THEN printf('\u%04x', unicode(c))
            ELSE printf('\u%04x\u%04x', 55296 + (unicode(c) - 65536) // 1024, 56320 + unicode(c) % 1024)
        END), ''), '"')) AS quoted
    FROM notes
), messages AS (
    SELECT *, concat('{"title": ', quoted[1], ', "content": ', quoted[2], ', "category": ', quoted[3],
                     ', "tags": [', array_to_string(quoted[5:], ', '), '], "source": "google_tasks", "timestamp": "',
                     note_ts, '", "google_task_id": ', quoted[4], '}') AS msg_value
    FROM escaped
)
SELECT *, coalesce(array_to_string(tag_list, ','), '') AS tags, strlen(category) + strlen(msg_value) AS size_bytes,
       CASE WHEN clean_text = '' AND content = '' THEN 'skipped'
            WHEN size_bytes > 1000000 THEN 'rejected'
            ELSE 'published' END AS outcome
FROM messages
