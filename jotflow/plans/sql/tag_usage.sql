-- uses: task_tags
SELECT tag, sum(occurrences)::BIGINT AS uses, count(*) AS task_count, count(*) FILTER (first_place = 1) AS first_count,
       count(DISTINCT account_id) AS accounts, max(updated_at) AS last_used,
       tag IN (SELECT category FROM routes) AS has_route
FROM task_tags
LEFT JOIN task_lists USING (list_id)
GROUP BY tag
