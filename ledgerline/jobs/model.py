"""The retail tables of one landing folder, as lazy bronze and silver frames."""

from __future__ import annotations

import datetime as dt
import hashlib
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerline import rules
from ledgerline.contracts import load_contracts
from ledgerline.operators import silver
from ledgerline.operators.conform import ConformReport, conform_columns
from ledgerline.session import lake_root
from ledgerline.sources.landing import list_files, read_files, read_landing
from ledgerline.sources.zones import Lake, new_run, read_table, write_table

# Business date on which membership activity of customers is judged, unless given: the
# day after the last order date of the landing snapshot.
DEFAULT_AS_OF = dt.date(2026, 5, 31)
# Session setting that overrides the business date.
AS_OF_CONF = "spark.ledgerline.as_of"
# Name of the column-contract table in a landing folder.
CONTRACT_TABLE = "column_contracts"


def landing_slug(landing_dir: str) -> str:
    """A stable folder name for the lake built from one landing folder.

    Lakes of different landing folders never share tables, so a keyed table merged from
    one source is never mixed with another's rows.
    """
    base = landing_dir.rstrip("/").rsplit("/", 1)[-1] or "landing"
    digest = hashlib.sha1(landing_dir.rstrip("/").encode("utf-8")).hexdigest()[:8]
    return f"{base}-{digest}"


class RetailTables:
    """Bronze and silver frames of the landing tables in one folder.

    Frames are built lazily and share nothing but their plans; each action re-reads the
    Parquet landing files (column pruning and filters reach the scan).
    """

    def __init__(
        self,
        spark: SparkSession,
        landing_dir: str,
        fmt: str = "parquet",
        as_of: dt.date | None = None,
        lake: Lake | None = None,
        email_salt: str = "",
    ) -> None:
        self.spark = spark
        self.landing_dir = landing_dir.rstrip("/")
        self.fmt = fmt
        conf_as_of = spark.conf.get(AS_OF_CONF, None)
        self.as_of = as_of or (dt.date.fromisoformat(conf_as_of) if conf_as_of else DEFAULT_AS_OF)
        self.email_salt = email_salt
        self.lake = lake or new_run(f"{lake_root(spark)}/{landing_slug(self.landing_dir)}")

    @cached_property
    def contracts(self) -> dict[str, StructType]:
        return load_contracts(self.raw(CONTRACT_TABLE))

    def raw(self, table: str) -> DataFrame:
        """A landing or reference table as it arrived."""
        return read_landing(self.spark, self.landing_dir, table, self.fmt)

    def landed_files(self, table: str) -> DataFrame:
        """The files that a landing table consists of."""
        return list_files(self.spark, f"{self.landing_dir}/{table}.{self.fmt}")

    def raw_files(self, table: str, paths: list[str]) -> DataFrame:
        """Some of a landing table's files as they arrived."""
        return read_files(self.spark, paths, self.fmt)

    def conformed(self, table: str) -> tuple[DataFrame, ConformReport]:
        return conform_columns(self.raw(table), self.contracts[table], email_salt=self.email_salt)

    def bronze(self, table: str) -> DataFrame:
        return self.conformed(table)[0]

    @property
    def orders(self) -> DataFrame:
        return self.bronze(rules.ORDERS)

    @property
    def customers(self) -> DataFrame:
        return self.bronze(rules.CUSTOMERS)

    @property
    def products(self) -> DataFrame:
        return self.bronze(rules.PRODUCTS)

    @property
    def feedback(self) -> DataFrame:
        return self.bronze(rules.FEEDBACK)

    def orders_enriched(self) -> DataFrame:
        return silver.orders_enriched(self.orders, self.customers, self.products)

    def customers_clean(self) -> DataFrame:
        return silver.customers_clean(self.customers, self.as_of)

    def products_clean(self) -> DataFrame:
        return silver.products_clean(self.products)

    def feedback_enriched(self) -> DataFrame:
        return silver.feedback_enriched(self.feedback, self.orders)


class WrittenSilver(RetailTables):
    """Retail tables whose enriched orders and feedback are written once to the run's silver zone.

    For jobs that aggregate the same silver tables many times: each aggregation reads only the
    columns it needs, and a lost executor costs none of the work.
    """

    def __init__(self, base: RetailTables) -> None:
        super().__init__(base.spark, base.landing_dir, base.fmt, base.as_of, base.lake, base.email_salt)
        self._orders = self._written("orders_enriched", super().orders_enriched())
        self._feedback = self._written("feedback_enriched", super().feedback_enriched())

    def _written(self, table: str, df: DataFrame) -> DataFrame:
        return read_table(self.spark, write_table(df, self.lake.path("silver", table)))

    def orders_enriched(self) -> DataFrame:
        return self._orders

    def feedback_enriched(self) -> DataFrame:
        return self._feedback
