"""Price models: feature preparation, stable splits, fitting, evaluation,
run records and scoring, on MLlib."""
