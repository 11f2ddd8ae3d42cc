"""Table operators: DataFrame-to-DataFrame steps of the four jobs."""
