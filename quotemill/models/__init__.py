"""Models learned from the warehouse. Training is distributed; only coefficients and metrics are collected."""
