"""Weather jobs that transform polled API responses into observations by hour and location."""
