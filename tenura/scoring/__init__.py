"""Model-agnostic processing of churn probabilities: risk bands, lists and metrics."""
