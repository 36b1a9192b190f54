"""trialspark: normalize and analyze study-registry exports with Spark.

The library turns the registry's wide export (16 text columns with
`;`-separated multi-value fields) into a six-table relational model
(organizations, trials, conditions, interventions and two link tables),
checks its keys, and computes the ranked dashboard reports.  Every step is
a DataFrame plan, so Catalyst prunes, pushes down and plans the shuffles.
"""

__version__ = "0.1.0"
