"""Spatial analyses of requests: maps, incidents, crew zones and location cleaning."""
