"""Jobs of the mart and of the enrolment audits.

Every public job takes ``(spark, base)`` - ``base`` is the folder that holds one
``<table>.parquet`` per source table - and returns a DataFrame.  The DataFrame
builders they call take and return DataFrames, so they also run over tables
read from anywhere else.
"""
