"""Reusable DataFrame-to-DataFrame steps the plans are composed from.

* ``filters``     header filters, strict-integer key filters, width checks and
                  assertions that fail a job from inside the plan
* ``aggregates``  grouped sums, counts, floored maxima, two-level subtotals
* ``joins``       lookup collapsing, checked broadcasts, strict / inner / left /
                  full joins with defaults
* ``dedup``       exact-copy counts, copy removal, greatest row per key
* ``ranking``     global and per-group top-k with deterministic ranks
* ``series``      daily bars and per-series windows over them
* ``sketches``    bounded-memory frequent-item summaries
* ``components``  connected components of a link table
"""
