"""lineagewave: table lineage and dependency graphs as Spark jobs.

From a table of notebook sources, a catalog listing and naming rules, the
library extracts parameters, expands templated names, finds what every
notebook reads and builds the table dependency graph. On that graph, or on
any edge table of a scheduler, it computes the transitive reduction,
reachability, cycles, degrees and parallel execution levels. Every step is
a DataFrame job; nothing is gathered on one machine.
"""
