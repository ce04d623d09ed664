"""The trade archive: valid, deduplicated trades partitioned by date."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.market import is_valid_trade, trade_date, trade_rejection_reason
from tickloom.operators.resends import deduplicate_trades
from tickloom.sources.tables import write_once_and_read


class ArchiveMismatchError(RuntimeError):
    """Raised when the archive and quarantine counts do not reconcile with the log's row count."""


def archive_trades(trades: DataFrame, folder: str) -> DataFrame:
    """Write the ``archive`` and ``quarantine`` tables to ``folder`` and return the archive.

    Archived trades include a ``deliveries`` count and quarantined trades a rejection ``reason``.
    The output is reconciled against the log's row count, which also detects stale output
    written by an earlier run over a shorter log.
    """
    valid_df = deduplicate_trades(trades.where(is_valid_trade())).withColumn(
        "trade_date", trade_date()
    )
    archive_df = write_once_and_read(
        valid_df, folder, "archive", ["trade_date"], ["symbol", "trade_time"]
    )
    invalid_df = trades.withColumn("reason", trade_rejection_reason()).dropna(
        subset="reason"
    )
    quarantined_count = write_once_and_read(invalid_df, folder, "quarantine").count()

    archived_count, delivery_count = archive_df.agg(
        F.count("*"), F.zeroifnull(F.sum("deliveries"))
    ).first()
    input_count = trades.count()
    if delivery_count + quarantined_count != input_count:
        raise ArchiveMismatchError(
            f"{archived_count} archived, {delivery_count - archived_count} repeated and {quarantined_count} "
            f"quarantined rows do not add up to {input_count}"
        )
    return archive_df
