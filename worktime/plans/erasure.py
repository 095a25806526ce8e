"""Erasure requests: named accounts leave every stored table and the published reports."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from worktime.operators.quality import folded_name, strip_spaces
from worktime.plans.jobs import JobConfig, run_all_reports
from worktime.sources.sinks import read_back_table, write_table
from worktime.sources.workspace import new_run_dir


@dataclass(frozen=True)
class StoredTable:
    """A table that holds accounts: a name for the record, its JDBC settings or Parquet folder, and its account column."""

    name: str
    place: object
    account: str = "username"


def is_listed(account: str, names: Iterable[str]) -> Column:
    """True where the account is one of ``names``, whatever the letter case and surrounding white space.

    Part of a name never matches, and neither does a NULL account.
    """
    listed = [F.lower(strip_spaces(F.lit(name))) for name in set(names)]
    return F.coalesce(folded_name(account).isin(listed), F.lit(False))


def erase_from(spark: SparkSession, names: Iterable[str], table: StoredTable) -> tuple[int, int]:
    """Replace a stored table by its rows without the listed accounts; return how many rows went and how many stayed.

    Counting reads only the account column, and names are compared once per
    account, not once per row; rows then go by the exact spellings found.  A table
    without any listed account isn't written.  Otherwise the kept rows are first written in full to the
    shared run folder and replace the table from there.  Should the replacement
    break off, the table may be incomplete: restore it from the folder that the error names.
    """
    stored = read_back_table(spark, table.place)
    listed = is_listed(table.account, names)
    removed, total, spellings = stored.groupBy(table.account).agg(F.count(F.lit(1)).alias("_rows")).agg(
        F.sum(F.when(listed, F.col("_rows")).otherwise(0)), F.sum("_rows"), F.collect_list(F.when(listed, F.col(table.account)))
    ).first()
    removed, kept = removed or 0, (total or 0) - (removed or 0)
    if removed:
        gone = F.coalesce(F.col(table.account).isin(spellings), F.lit(False))
        staged = new_run_dir(spark, f"kept-{table.name}")
        stored.where(~gone).write.parquet(staged)
        try:
            write_table(spark.read.parquet(staged), table.place)
        except Exception as error:
            raise RuntimeError(f"{table.name} was not replaced; all rows to keep are in {staged}") from error
    return removed, kept


def erase_accounts(spark: SparkSession, names: Iterable[str], tables: Iterable[StoredTable], config: JobConfig) -> DataFrame:
    """Remove the named accounts from every table, publish all reports anew, and return the record of the run.

    The record has table_name, removed_rows and kept_rows for each table, also
    where nothing was removed.  ``config`` names the log and the idle table that
    the reports read, and where they are published; earlier reports are replaced.
    Running the same request again removes nothing.
    """
    names = list(names)
    record = [(table.name, *erase_from(spark, names, table)) for table in tables]
    run_all_reports(spark, config)
    return spark.createDataFrame(record, "table_name string, removed_rows long, kept_rows long")
