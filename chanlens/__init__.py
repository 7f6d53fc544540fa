"""chanlens: marketing channel analytics on Apache Spark.

The library loads ad spend, tracker web events and CRM deals, cleans them
with audited deduplication and key repair, runs data-quality checks, and
builds channel performance, funnel, acquisition-cost, attribution and
behaviour tables. Every job is a DataFrame transformation built from
Spark's own functions; only writers, the quality gate and the streaming
jobs trigger actions.

Sub-packages:

* ``functions``  - column expressions (safe ratios, exact money sums, keys).
* ``sources``    - raw table readers, staging projections, raw feed parsers,
  file sinks and the warehouse folder.
* ``operators``  - reusable relational building blocks (dedupe, orphan keys,
  sessions, touches).
* ``plans``      - the jobs: cleaning, marts, reports, quality, attribution,
  behaviour, CRM, campaigns, loads and merges, the ELT run.
* ``streaming``  - Structured Streaming jobs over the event stream.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
