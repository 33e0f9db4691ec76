SELECT account_id,
       first(list_id ORDER BY list_position, list_id) FILTER (WHERE title = 'Kafka Inbox') AS inbox_id
FROM task_lists
GROUP BY account_id
