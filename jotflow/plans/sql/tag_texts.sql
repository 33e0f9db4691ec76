-- uses: tagged_tasks
SELECT task_id, clean_text, tag_list[1] AS category, coalesce(array_to_string(tag_list, ','), '') AS tags,
       len(tag_list)::INT AS tag_count
FROM tagged_tasks
