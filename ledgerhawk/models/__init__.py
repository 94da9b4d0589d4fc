"""Fraud models: fitting, scoring, tuning, saving and loading."""
