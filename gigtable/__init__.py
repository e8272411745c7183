"""gigtable: turn scraped festival event listings into a clean, quality-checked table.

Three stages, each a set of plain DataFrame functions:

* extract  - stored agenda and detail pages -> raw 14-field records (``operators.html``,
  ``plans.scrape``);
* clean    - raw records -> the 18-column typed event table (``functions``, ``operators.frames``,
  ``operators.venues``, ``plans.clean``);
* check    - a ruleset -> one result row per rule (``operators.quality``, ``plans.checks``).

``plans`` holds the runnable jobs, each a function of ``(spark, tables_dir)``; ``streaming``
holds the incremental versions that follow landing crawl files.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
