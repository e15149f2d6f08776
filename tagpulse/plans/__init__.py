"""Complete jobs and reports. Each public function takes a SparkSession and
the folder holding the input tables (``<name>.parquet``) and returns a
DataFrame; jobs that must leave files behind write them below the session's
work folder (see :mod:`tagpulse.session`)."""
