"""Pipeline jobs. Each reads and validates its inputs, chains operators, writes output tables and reports a summary."""
