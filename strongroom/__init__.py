"""Archive order records and invoice documents on Spark, and monitor their data quality."""

from strongroom.run import Run
from strongroom.session import build_session, configure
from strongroom.sources.archive import Archive
from strongroom.sources.snapshot import Snapshot

__all__ = ["Archive", "Run", "Snapshot", "build_session", "configure"]
