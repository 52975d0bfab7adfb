"""General DataFrame operators the mart is built from.

Each operator takes column names and rules as arguments and returns a lazy
DataFrame; the IVR and enrolment plans in ``callmart.plans`` compose them.
"""
