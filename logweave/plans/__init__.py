"""Named jobs: each reads the tables of a data folder and returns its result.

Every job takes ``(spark, data_dir)``.  Jobs that also write output
(snapshots, quarantines, partitioned files) write below the session's
checkpoint folder (see ``logweave.session.work_root``) and return the
result read back from what they wrote.
"""
