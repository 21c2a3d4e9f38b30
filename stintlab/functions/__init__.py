"""Column functions: text cleaning of logger cells, names, ids and small helpers."""
