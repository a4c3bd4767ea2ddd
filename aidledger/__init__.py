"""aidledger: humanitarian and development finance statistics on Apache Spark.

The package turns raw funding records, statistical cubes and macro releases
into a curated constant-price flow ledger, deflator and exchange-rate panels,
donor and recipient assistance totals, and reconciled government figures.
Every operator is a ``DataFrame -> DataFrame`` function built from Spark's
own relational operators, so Catalyst plans, prunes and pushes down the work.

Layout:

* ``sources``   -- declared input schemas, table readers, document scans, sinks
* ``functions`` -- column expressions shared by the operators
* ``operators`` -- the accounting rules (flows, prices, donors, recipients,
  reconciliation, needs)
* ``plans``     -- ready-to-run jobs that read the input tables under a root
  folder and return one result table each
* ``streaming`` -- the incremental, stream-fed ledger
"""

from aidledger.params import Params

__all__ = ["Params"]
