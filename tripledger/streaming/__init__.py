"""Streaming jobs that process incoming files. Each can restart without losing or duplicating rows."""
