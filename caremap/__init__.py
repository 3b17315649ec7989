"""Spark jobs over a registry of health and social-care facilities.

Raw extracts are cleaned, classified, geolocated and joined to municipality
and department data; the curated tables then answer listings, facility
profiles, rankings, territory statistics and data-quality checks.
"""
