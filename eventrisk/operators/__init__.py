"""Reusable DataFrame operators: spatial, relational, sampling, features, GLM,
evaluation, diagnostics, ranking and the model registry."""
