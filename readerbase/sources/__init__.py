"""Table definitions, readers for feeds and landed exports, and the tenant's warehouse tables."""
