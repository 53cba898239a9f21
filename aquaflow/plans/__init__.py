"""Jobs: read the tables of a data folder, run the operators, write results.

Every public job takes ``(spark, data_dir)`` plus keyword parameters whose
defaults are the reporting settings of the monitoring snapshot.
"""
