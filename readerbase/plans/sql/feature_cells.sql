-- The non-null model features of `store`, which the enclosing statement defines, one per row.
SELECT user_id, feature, position, value
FROM (
    UNPIVOT (SELECT user_id, try_cast(COLUMNS(* EXCLUDE user_id) AS DOUBLE) FROM store)
    ON COLUMNS(* EXCLUDE user_id) INTO NAME feature VALUE value
)
JOIN {{model_features}} USING (feature)
