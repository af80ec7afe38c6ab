-- The device owners under a stable key.
SELECT *, sha256(user_pseudo_id) AS bridge_id FROM {{device_owners}}
