"""Operators: DataFrame-to-DataFrame steps of the cleaning, quality, merge, star and report jobs."""
