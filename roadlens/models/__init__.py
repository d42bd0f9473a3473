"""Models for traffic pattern clustering, injury severity, imputation and forecasting."""
