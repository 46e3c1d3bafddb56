"""Statistical models for imputing missing states and estimating lengths of stay, forecasts, weights and city types."""
