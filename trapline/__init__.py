"""trapline: SSH honeypot telemetry analytics on Apache Spark.

Sensors report every password or public-key login attempt. trapline turns
those feeds into attempt, attacker, session and key tables, keeps them current
in batch or as a stream, audits and repairs them, and builds the report set
(top credentials, countries, activity histograms, map data, sensor status).

Every job is a DataFrame transformation; Spark plans and runs the work.
"""

__version__ = "0.1.0"
