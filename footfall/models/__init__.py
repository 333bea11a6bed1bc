"""Models trained on historical data: bot detection, segmentation, recommendations, forecasts and traffic baselines."""
