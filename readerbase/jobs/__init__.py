"""Jobs that modify a tenant's tables. Each commits its writes atomically and is safe to rerun."""
