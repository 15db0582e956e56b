"""Incrementally update stored tables with late files, corrections and master data changes."""
