"""vaultline: a Spark-native Data Vault pipeline for group-membership event logs.

The package turns raw CSV deliveries of a social network's group-membership log
into a staged table, incrementally loaded Data Vault link and satellite tables,
data-quality audits and cohort engagement reports.  Every step is a Spark
DataFrame job; nothing is pulled through the driver beyond counts and bounded
samples.

Sub-packages:

* ``functions``  - column expressions: event cleaning, hash keys, CSV field
  parsing, calendar tiers.
* ``sources``    - table readers, landed-file audits and the CSV scanner.
* ``operators``  - staging loads, vault loads, quality checks, membership
  history, invitation graphs and sketches.
* ``plans``      - ready-to-run jobs over a folder of input tables.
* ``streaming``  - Structured Streaming versions of the loads.
"""

__version__ = "0.1.0"
