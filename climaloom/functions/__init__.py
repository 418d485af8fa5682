"""Column expressions shared by the operators: line layout, calendar, anomaly classes, statistics and geometry."""
