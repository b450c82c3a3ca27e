"""Reports kept up to date while extract files arrive as a stream."""

from urbanstat.streaming.live import (
    LIVE_REPORTS,
    current_report,
    run_live_report,
    typed_stream,
)

__all__ = ["LIVE_REPORTS", "current_report", "run_live_report", "typed_stream"]
