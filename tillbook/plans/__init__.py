"""End-to-end pipelines that load and validate data, compute KPIs and write the results."""
