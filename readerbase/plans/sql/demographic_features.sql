-- The age and income levels of each reader's most confident usable match.
SELECT user_id,
    coalesce(list_position(['age_18_24', 'age_25_34', 'age_35_44', 'age_45_54', 'age_55_64',
        'age_65_plus'], age_range), 0)::SMALLINT AS age_score,
    coalesce(list_position(['lt_30k', 'range_30_50k', 'range_50_75k', 'range_75_100k',
        'range_100_150k', 'gt_150k'], income_range), 0)::SMALLINT AS income_score,
    has_children IS TRUE AS has_children
FROM demographics
WHERE user_id IS NOT NULL AND match_confidence >= 0.70
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY match_confidence DESC, demo_id DESC) = 1
