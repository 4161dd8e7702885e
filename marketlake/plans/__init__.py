"""DataFrame patterns that keep partitions balanced when keys are skewed."""
