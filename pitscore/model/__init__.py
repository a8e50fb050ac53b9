"""Training, tuning, persistence and explainability for the Spark ML repayment model."""
