"""Generic DataFrame operators for panel data, independent of any economic column names."""
