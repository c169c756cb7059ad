"""Readers and writers: landed tables, panels as CSV, backtest and training files."""
