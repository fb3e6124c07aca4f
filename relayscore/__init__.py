"""relayscore: move tabular records through message logs and score them with MLlib.

The library is a set of DataFrame-to-DataFrame functions that work on batch
tables and Structured Streaming frames alike:

* ``functions``  column expressions for payloads, JSON records and CSV lines
* ``sources``    CSV landing, message topics (Kafka or Parquet folders), consumer offsets
* ``operators``  record transforms, data-quality reports and the classifier
* ``streaming``  sinks, write-back and restartable bounded runs
* ``plans``      end-to-end jobs and the named queries built from them
"""

from relayscore.schema import ENVELOPE_SCHEMA, RECORD_FIELDS, RECORD_SCHEMA

__all__ = ["ENVELOPE_SCHEMA", "RECORD_FIELDS", "RECORD_SCHEMA"]
