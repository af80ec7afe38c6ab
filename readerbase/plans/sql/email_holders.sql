-- The accounts that currently hold each address.
SELECT lower(trim(email, ' ')) AS address, list(user_id) AS holders
FROM {{current_accounts}}
GROUP BY address
