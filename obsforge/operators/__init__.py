"""Generic DataFrame operators with no weather-specific logic. Columns and rules are parameters."""
