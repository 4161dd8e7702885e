"""Job that processes history requests and reports the unanswered ones."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from marketlake.operators.history import history, find_unanswered_requests
from marketlake.sources.tables import write_table


@dataclass(frozen=True)
class HistoryResult:
    """Bars for the answered requests, plus the unanswered requests with a reason for each."""

    bars: DataFrame
    unanswered: DataFrame


def process_history_requests(
    requests: DataFrame, output: str, **tables: DataFrame
) -> HistoryResult:
    """Write the requested bars to ``OUTPUT/bars`` and unanswered requests to ``OUTPUT/unanswered``.

    ``tables`` are the source tables passed to :func:`marketlake.operators.history.history`.
    """
    bars = write_table(history(requests, **tables), f"{output}/bars")
    unanswered = write_table(
        find_unanswered_requests(requests, bars), f"{output}/unanswered"
    )
    return HistoryResult(bars, unanswered)
