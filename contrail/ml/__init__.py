"""Delay models on Spark ML: sampling, features, models, metrics, tuning."""
