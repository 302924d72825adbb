"""Query plan patterns that distribute work across the cluster when keys are skewed."""
