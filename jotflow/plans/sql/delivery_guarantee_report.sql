-- uses: delivery_audit
SELECT group_id, auto_commit,
       count(*) FILTER (verdict = 'written') AS written, count(*) FILTER (verdict = 'duplicated') AS duplicated,
       count(*) FILTER (verdict = 'skipped') AS skipped, count(*) FILTER (verdict = 'pending') AS pending,
       count(*) FILTER (verdict = 'lost') AS lost,
       coalesce(sum(writes - 1) FILTER (verdict = 'duplicated'), 0)::BIGINT AS extra_writes,
       lost / nullif(written + duplicated + lost, 0) AS loss_rate,
       if(lost > 0, if(duplicated > 0, 'none', 'at_most_once'), if(duplicated > 0, 'at_least_once', 'exactly_once'))
           AS guarantee
FROM delivery_audit
LEFT JOIN consumer_groups USING (group_id)
GROUP BY group_id, auto_commit
