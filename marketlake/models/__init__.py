"""Models trained on stored bars. Spark aggregates the data; only parameters are collected."""
