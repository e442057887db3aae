"""Column functions for raw kline fields and series names."""
