"""DataFrame operators: cleaning, deduplication, the star build, quality rules, merges,
approximate summaries and synthetic data."""
