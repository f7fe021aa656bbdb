"""Scans and sinks: landed pages, the raw zone, normalized runs, exports and the warehouse."""
