-- Each reader's comments, likes and shares, and their weighted sum.
SELECT user_id, count_if(event_type = 'comment')::INT AS total_comments,
    count_if(event_type = 'like')::INT AS total_likes_given,
    count_if(event_type = 'share')::INT AS total_shares,
    3 * total_comments + total_likes_given + 2 * total_shares AS social_engagement_score
FROM (SELECT DISTINCT * FROM social_events)
GROUP BY user_id
