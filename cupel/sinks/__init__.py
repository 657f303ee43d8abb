"""Lake tables, merges, load logs and warehouses. Every write is safe to retry if interrupted."""
