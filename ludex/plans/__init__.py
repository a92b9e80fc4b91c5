"""The catalogue's jobs, each a DataFrame plan."""
