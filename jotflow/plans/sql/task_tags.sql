-- uses: tagged_tasks
SELECT task_id, list_id, updated_at, tag, min(place) AS first_place, count(*) AS occurrences
FROM (SELECT *, unnest(tag_list) AS tag, generate_subscripts(tag_list, 1) AS place FROM tagged_tasks)
GROUP BY ALL
