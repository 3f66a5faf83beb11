"""Jobs that replay archived deliveries into persisted tables and report the results."""
