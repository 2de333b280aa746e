"""cardscreen: rule-based card-payment screening on Spark.

The package turns raw payment messages, checkout submissions and load-test
replay files into a clean 19-column transaction table, validates each
transaction, joins it to cardholder profiles and fraud, criminal and
chargeback history, and gives every transaction a score, a verdict and the
first failed check. Every job is a Spark DataFrame plan (batch or Structured
Streaming); no row passes through the Spark driver.

Layout:

* ``functions``  column-expression builders (checks, text clean-up, JSON).
* ``sources``    table readers with explicit schemas, lookup loaders, text scans.
* ``operators``  DataFrame -> DataFrame jobs: ingest, clean-up, audits,
                 scoring, profiles and joins, reports, exploration.
* ``sinks``      CSV, JSON, topic-row and console outputs, redaction.
* ``streaming``  Structured Streaming jobs built from the same operators.
* ``plans``      named end-to-end jobs over a folder of tables.
"""

from cardscreen.rules import COMPAT, STANDARD, RuleSet

__all__ = ["COMPAT", "STANDARD", "RuleSet"]
__version__ = "0.1.0"
