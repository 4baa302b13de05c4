"""Hotel booking analytics on Spark: landing files to bronze, silver, gold, reports and a price model.

Subpackages:
- `functions`: column expressions that parse landing text and compute ratios.
- `operators`: generic DataFrame operators (deduplication, interval overlap joins, connected
  components, global numbering, null-safe lookups).
- `sources`: landing-file discovery and CSV scanning, and where layer tables are stored.
- `plans`: the silver cleaners, gold KPIs, reports, quality checks, price model and layer jobs.
- `streaming`: incremental ingestion and continuously maintained silver and KPIs.

`innsight.jobs` runs any of them over a folder of raw tables.
"""
