"""Training, tuning and applying rent models with MLlib."""
