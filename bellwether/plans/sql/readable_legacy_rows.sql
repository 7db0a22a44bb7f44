SELECT row_id, model_name, layout,
    CASE WHEN json_valid(payload) THEN if(json_type(payload) = 'OBJECT', payload, NULL) END AS saved
FROM legacy_rows
WHERE layout BETWEEN 1 AND 13 AND saved IS NOT NULL
