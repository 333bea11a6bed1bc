"""Sources and sinks: log files, day-partitioned tables, topics, databases and the serving store."""
