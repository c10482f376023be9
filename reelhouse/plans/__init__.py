"""Complete jobs, each also exposed as a function of (spark, folder of input tables)."""
