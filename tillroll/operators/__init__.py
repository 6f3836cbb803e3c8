"""Models on DataFrames: stage, business, reports and data-quality checks."""
