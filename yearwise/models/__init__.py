"""Training, tuning, saving and applying regression models."""
