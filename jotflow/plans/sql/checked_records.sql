-- uses: log_records
WITH texts AS (
    SELECT *, try(decode(msg_key)) AS key_text, try(decode(msg_value)) AS value_text FROM log_records
), docs AS (
    SELECT *, if(json_valid(value_text), value_text, NULL) AS doc FROM texts
)
SELECT *, CASE
    WHEN msg_value IS NULL THEN 'null_value'
    WHEN value_text IS NULL OR (msg_key IS NOT NULL AND key_text IS NULL) THEN 'bad_utf8'
    WHEN doc IS NULL THEN 'bad_json'
    WHEN json_type(doc) <> 'OBJECT' THEN 'not_object'
    WHEN json_type(doc, '$.title') <> 'VARCHAR' OR json_type(doc, '$.content') <> 'VARCHAR'
      OR json_type(doc, '$.category') NOT IN ('VARCHAR', 'NULL')
      OR json_type(doc, '$.timestamp') NOT IN ('VARCHAR', 'NULL')
      OR json_type(doc, '$.tags') NOT IN ('ARRAY', 'NULL')
      OR NOT list_has_all(['VARCHAR'], json_type(doc, '$.tags[*]')) THEN 'bad_field'
    END AS reason
FROM docs
