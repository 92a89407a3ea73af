"""Statistical and ML models. Spark aggregates the rows; only parameters reach the driver."""
