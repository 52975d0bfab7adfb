"""callmart: a Spark-native call-centre (IVR) data mart and relational audit toolkit.

The package turns raw phone-menu logs (calls, the menu modules each call passed
through, and the steps inside each module) into a flattened detail table and a
per-call summary with routing, identity, outage, identification and 24-hour
repeat-call indicators.  It also audits and loads a related enrolment database
under its declared constraints.  Every job is a DataFrame plan that Spark
partitions, shuffles and optimises; nothing whole passes through the driver.
"""

__version__ = "0.1.0"
