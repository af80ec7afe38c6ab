-- The third-party matches, resolved by hashed address, without the attributes of weak matches.
SELECT demo_id, coalesce(delivered.user_id, if(len(holders) = 1, holders[1], NULL)) AS user_id,
    delivered.hashed_email, delivered.match_confidence, strong.age_range, strong.gender,
    strong.income_range, strong.has_children, strong.home_ownership, strong.education,
    strong.address_state, strong.address_zip, delivered.match_date,
    CASE WHEN delivered.user_id IS NOT NULL THEN 'given' WHEN holders IS NULL THEN 'unmatched'
        WHEN len(holders) = 1 THEN 'stitched' ELSE 'ambiguous' END AS resolution,
    delivered.match_confidence < 0.70 AS excluded
FROM demographics delivered
LEFT JOIN (FROM demographics WHERE match_confidence >= 0.70) strong USING (demo_id)
LEFT JOIN {{email_holders}} ON sha256(address) = lower(trim(delivered.hashed_email, ' '))
