"""End-to-end jobs over a folder of raw tables.

* ``etl_job``  the batch ETL: raw export to the eight curated tables
* ``report``   the dashboard report: every section's datasets, written once
* ``queries``  every dashboard dataset as a function of (session, raw folder)
"""
