"""Pre-aggregated fact tables for answering filtered queries without reading the raw tables."""
