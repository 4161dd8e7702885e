"""Convenience API for individual symbol lookups and searches in notebooks and small scripts."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions.intervals import INTRADAY
from marketlake.operators.history import history
from marketlake.operators.quotes import quote_snapshot
from marketlake.operators.requests import DEFAULTS, qualify_symbols
from marketlake.operators.search import symbol_search
from marketlake.plans.bounds import metadata_frame
from marketlake.schemas import TABLE_SCHEMAS
from marketlake.sources.tables import read_parquet, table_path


@dataclass(frozen=True)
class PriceStore:
    """Query interface for the tables in ``data_dir``.

    For bulk queries, pass a DataFrame of requests directly to the operators instead.
    """

    spark: SparkSession
    data_dir: str

    def history(
        self,
        symbol: str,
        exchange: str = DEFAULTS["exchange"],
        interval: str = DEFAULTS["interval_code"],
        n_bars: int = DEFAULTS["n_bars"],
        contract: int | None = None,
        extended_session: bool = False,
    ) -> DataFrame:
        """Return a symbol's latest bars, oldest first. Raise on an invalid interval or contract."""
        contract_str = None if contract is None else str(contract)
        request_row = (
            0,
            symbol,
            exchange,
            interval,
            n_bars,
            contract_str,
            extended_session,
            None,
        )
        request = metadata_frame(self.spark, [request_row], TABLE_SCHEMAS["requests"])
        qualified_symbol = qualify_symbols(request, strict=True).first().name

        source = "ticks" if interval in INTRADAY else "bars"
        tables = {table: self._table(table) for table in (source, "sessions", "splits")}
        if qualified_symbol.endswith("!"):
            tables["contracts"] = self._table("futures_contracts")
        else:
            tables[source] = tables[source].filter(F.col("symbol") == qualified_symbol)
        return history(request, **tables).drop("request_id").orderBy("datetime")

    def search(self, text: str, exchange: str | None = None) -> DataFrame:
        """Return the instruments whose short name or description contains ``text``."""
        request = metadata_frame(
            self.spark, [(0, text, exchange, None, None)], TABLE_SCHEMAS["searches"]
        )
        return (
            symbol_search(request, self._table("instruments"))
            .drop("search_id")
            .orderBy("symbol")
        )

    def quotes(self, *symbols: str) -> DataFrame:
        """Return full quote snapshots for the given qualified symbols."""
        trades = self._table("ticks").filter(F.col("symbol").isin(*symbols))
        return quote_snapshot(
            trades, self._table("instruments"), self._table("sessions")
        )

    def _table(self, name: str) -> DataFrame:
        return read_parquet(self.spark, table_path(self.data_dir, name), name)
