"""Dashboard totals and a lot register, updated incrementally from a stream of fact rows.

The state of these jobs grows with the number of lots and never expires, so it is too large for a
state store. It is kept in Parquet instead, and each batch appends only new data.
"""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by

from coldcount.analytics.lots import LOT_KEYS, has_lot
from coldcount.functions.dates import year_month
from coldcount.functions.measures import stock_measures, total
from coldcount.schemas import DATE, DOUBLE, LONG, TEXT, schema
from coldcount.scratch import checkpoint
from coldcount.streaming.deltas import DeltaTable, deduplicate_across_batches
from coldcount.streaming.job import StreamJob, UpsertTable

_GROUP_KEYS = ["fecha_corte", "almacen_grupo", "producto"]
_GROUP_STOCK_SCHEMA = schema(
    fecha_corte=DATE,
    almacen_grupo=TEXT,
    producto=TEXT,
    toneladas=DOUBLE,
    cantidad_cajas=LONG,
    pallets=LONG,
)
_TOTALS_SCHEMA = schema(_GROUP_STOCK_SCHEMA, lots=LONG)
_LOT_REGISTER_SCHEMA = schema(
    producto_key=TEXT,
    lote=TEXT,
    first_seen=DATE,
    last_seen=DATE,
    pallets=LONG,
    cantidad_cajas=LONG,
)


def _aggregate_totals(subtotals: DataFrame) -> DataFrame:
    return subtotals.groupBy(_GROUP_KEYS).agg(
        *stock_measures(), total("lots").alias("lots")
    )


class StockTotals(StreamJob):
    """Maintains stock totals and exact lot counts per date, warehouse group and product family.

    Each batch adds its own subtotals and counts only lots not already seen for the same date.
    """

    @cached_property
    def _table(self) -> UpsertTable:
        month = year_month("fecha_corte")
        return UpsertTable(
            self.spark, f"{self.folder}/totals", _TOTALS_SCHEMA, _GROUP_KEYS, month
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        stock = checkpoint(
            batch.groupBy(*_GROUP_KEYS, *LOT_KEYS).agg(*stock_measures())
        )
        lots = stock.select(*_GROUP_KEYS, *LOT_KEYS).dropna(subset=LOT_KEYS)
        new_lots = deduplicate_across_batches(
            lots, "fecha_corte", f"{self.folder}/lots", batch_id
        )
        changes = stock.unionByName(
            new_lots.withColumn("lots", lit(1)), allowMissingColumns=True
        )
        self._table.merge(
            _aggregate_totals(changes),
            batch_id,
            lambda existing, updates: _aggregate_totals(existing.union(updates)),
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select(*_GROUP_STOCK_SCHEMA.names, *LOT_KEYS)

    def read(self) -> DataFrame:
        return self._table.read()


def _aggregate_latest_stock(lot_records: DataFrame) -> DataFrame:
    """Aggregate register rows to one per lot, summing the quantities on its latest date."""
    quantity_cols = ["pallets", "cantidad_cajas"]
    first_seen = F.min("first_seen").alias("first_seen")
    return (
        lot_records.groupBy(*LOT_KEYS, "last_seen")
        .agg(first_seen, *(total(name).alias(name) for name in quantity_cols))
        .groupBy(LOT_KEYS)
        .agg(
            first_seen,
            F.max("last_seen").alias("last_seen"),
            *(max_by(name, "last_seen").alias(name) for name in quantity_cols),
        )
    )


class LotRegister(StreamJob):
    """Tracks each lot's first and last seen dates, and its stock on the last date.

    Each batch writes only the lots it changes, without rewriting lots that are no longer in stock.
    """

    @cached_property
    def _table(self) -> DeltaTable:
        return DeltaTable(
            self.spark,
            f"{self.folder}/register",
            _LOT_REGISTER_SCHEMA,
            _aggregate_latest_stock,
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        date_cols = dict.fromkeys(["first_seen", "last_seen"], col("fecha_corte"))
        return (
            stream.filter(has_lot())
            .withColumns(date_cols)
            .select(_LOT_REGISTER_SCHEMA.names)
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        self._table.add(batch, batch_id)

    def read(self) -> DataFrame:
        """Read the register. `in_stock` is derived on read because each new date changes it."""
        register = self._table.read()
        latest_date = register.select(F.max("last_seen")).scalar()
        return register.withColumn("in_stock", col("last_seen") == latest_date)
