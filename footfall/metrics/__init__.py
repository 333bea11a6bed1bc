"""Event-time window metrics. Each is defined once and runs on both batch and streaming visits."""
