"""Named queries that run operators and jobs against the tables in a data directory.

Every public function in these modules takes ``(spark, data_dir, settings)``, returns a DataFrame,
and can be run as ``python -m jotflow <name>``. Most are tested against a reference SQL statement
in the ``sql`` directory.
"""

from datetime import datetime, timezone

from jotflow.settings import Settings

# The default query settings pin the run time so that results are reproducible.
AS_OF_CAPTURE = Settings(run_time=datetime(2025, 3, 31, tzinfo=timezone.utc))
