"""KPIs for revenue, margin, rankings, inventory turnover and possible returns.

Each module defines DataFrame transformations first, followed by the jobs that run them on a data
directory. All jobs apply the store, region and date filters from their settings.
"""
