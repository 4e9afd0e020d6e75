"""Statistical models: risk adjustment, facility effects, predictions and member segments."""
