"""Training, evaluation, persistence and inference for the next-hour regression models."""
