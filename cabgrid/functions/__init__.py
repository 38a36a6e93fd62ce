"""Column expressions for timestamps, grid geometry, amounts and ride parsing and formatting."""
