"""Column-level helpers: geometry, seeded hash keys, model scoring, normal quantiles."""
