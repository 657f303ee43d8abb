"""Build aggregates and a star schema from a code-hosting site's hourly JSON event archive."""
