"""Experiment reports: balance checks and treatment effect estimates."""
