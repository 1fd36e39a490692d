"""Job definitions that apply operators to the fleet tables.

Every public function in the modules listed in ``rollwright.cli`` is a job. It takes ``(spark, data_dir)`` and
returns its result. Jobs that persist tables also take ``out_dir`` and write to ``<out_dir>/<job name>``.
"""
