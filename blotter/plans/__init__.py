"""The analyses. Each function takes DataFrames (the incident table and typed lookups) and
returns a DataFrame; each ``run_*`` companion takes ``(spark, folder)``, reads the raw tables
of ``folder`` (or a stored incident table, see :class:`blotter.sources.RawTables`) and runs it.

* ``calendar``  months, days, hours, reporting delays, rollups and trends
* ``day_parts`` incidents by part of the day, by premise and by ZIP code
* ``offences``  offences, weapons, arrests, premises, victims, modus-operandi codes
* ``income``    victim descent and incident volume by ZIP code and 2015 income
* ``stations``  distances to the assigned and the nearest police station
* ``geocoding`` the ZIP enrichment, its join strategies, coverage and ambiguous points
* ``quality``   table profile, rule violations, duplicates, status changes, quarantine
* ``hotspots``  hot points, k-means hotspots, distinct points, new station sites
* ``tables``    stored typed tables, the in-place update and the enriched fact table
* ``sql``       some of the questions written as SQL text
"""
