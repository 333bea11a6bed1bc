"""Analytics over historical data: traffic, visitors, user journeys and batch/streaming reconciliation."""
