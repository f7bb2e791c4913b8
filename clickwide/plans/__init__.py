"""The warehouse's jobs and reports, each a function of (spark, data folder)."""
