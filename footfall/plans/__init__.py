"""End-to-end jobs that compose sources, operators and sinks."""
