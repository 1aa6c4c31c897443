"""Model governance: training run tracking, metrics and model versioning."""
