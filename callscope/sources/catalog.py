"""Table catalog helpers: typed schemas from field specs, schema comparison, SQL over the tables, migrations.

Field specs are the JSON form warehouses use to declare tables: a list of
``{"name", "type", "mode", "fields"}`` objects, where ``RECORD`` nests
fields and ``REPEATED`` makes an array. Schema evolution is additive: new
nullable columns are compatible; removing a column or changing its type is
breaking.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from callscope.sources import changes
from callscope.sources.tables import read_table

# Warehouse field types and the Spark types they map to.
FIELD_TYPES = {
    "STRING": StringType(),
    "INTEGER": LongType(),
    "INT64": LongType(),
    "FLOAT": DoubleType(),
    "FLOAT64": DoubleType(),
    "NUMERIC": DoubleType(),
    "BOOLEAN": BooleanType(),
    "BOOL": BooleanType(),
    "TIMESTAMP": TimestampType(),
    "DATETIME": TimestampType(),
    "DATE": DateType(),
    "JSON": StringType(),
}


def schema_from_spec(fields: list[dict]) -> StructType:
    """A Spark schema from a list of field specs (RECORD/STRUCT nest, REPEATED wraps in an array, REQUIRED is not nullable)."""
    out = []
    for f in fields:
        t = f.get("type", "STRING").upper()
        if t in ("RECORD", "STRUCT"):
            dt: DataType = schema_from_spec(f.get("fields", []))
        elif t in FIELD_TYPES:
            dt = FIELD_TYPES[t]
        else:
            raise ValueError(f"unknown field type {t} of {f.get('name')}")
        mode = f.get("mode", "NULLABLE").upper()
        if mode == "REPEATED":
            dt = ArrayType(dt, True)
        out.append(StructField(f["name"], dt, mode != "REQUIRED"))
    return StructType(out)


@dataclass
class SchemaDiff:
    added: list[str] = field(default_factory=list)
    removed: list[str] = field(default_factory=list)
    type_changes: list[tuple[str, str, str]] = field(default_factory=list)

    @property
    def compatible(self) -> bool:
        return not self.removed and not self.type_changes


def _flatten(s: StructType, prefix: str = "") -> dict[str, str]:
    out = {}
    for f in s.fields:
        name = prefix + f.name
        dt = f.dataType
        if isinstance(dt, StructType):
            out.update(_flatten(dt, name + "."))
        elif isinstance(dt, ArrayType) and isinstance(dt.elementType, StructType):
            out[name] = "array"
            out.update(_flatten(dt.elementType, name + "[]."))
        else:
            out[name] = dt.simpleString()
    return out


def schema_diff(old: StructType, new: StructType) -> SchemaDiff:
    """Added, removed and retyped (nested) columns between two schemas."""
    a, b = _flatten(old), _flatten(new)
    return SchemaDiff(
        added=sorted(set(b) - set(a)),
        removed=sorted(set(a) - set(b)),
        type_changes=sorted((k, a[k], b[k]) for k in set(a) & set(b) if a[k] != b[k]),
    )


def register_views(spark: SparkSession, root: str, names: list[str]) -> None:
    """Register each table below ``root`` as a temporary view of its own name."""
    for n in names:
        read_table(spark, root, n).createOrReplaceTempView(n)


def sql_over_views(spark: SparkSession, root: str, names: list[str], text: str) -> DataFrame:
    """Run ad-hoc SQL over the named tables (registered as views)."""
    register_views(spark, root, names)
    return spark.sql(text)


class MigrationRefused(RuntimeError):
    """Raised when a rebuilt table would not hold the same number of rows."""


def migrate_table(table: DataFrame, columns: dict[str, str], path: str) -> None:
    """Rebuilds ``table`` with ``columns`` (name -> SQL expression over its columns) at the new ``path``.

    Nothing is written and MigrationRefused is raised if the expressions do not
    give a row for every row. Readers change to ``path`` once this returns.
    """
    new = table.select(*[F.expr(expr).alias(name) for name, expr in columns.items()])
    before, after = table.count(), new.count()
    if after != before:
        raise MigrationRefused(f"{before} rows before, {after} after")
    new.write.parquet(path)


SCHEMA_VERSIONS = "table_name string, version string, applied_by string, notes string, applied_at timestamp"


def record_schema_version(spark: SparkSession, path: str, table_name: str, version: str, applied_by: str, notes: str = "") -> None:
    """Append one schema-version entry to the version log at ``path``."""
    row = spark.range(1).select(*(F.lit(v).alias(c) for c, v in zip(("table_name", "version", "applied_by", "notes"), (table_name, version, applied_by, notes))))
    changes.append(row.withColumn("applied_at", F.current_timestamp()), path)


def schema_versions(spark: SparkSession, path: str) -> DataFrame:
    """The version log at ``path``."""
    return changes.written(spark, path, SCHEMA_VERSIONS).select("table_name", "version", "applied_by", "notes", "applied_at")


def latest_schema_versions(log: DataFrame) -> DataFrame:
    """The latest entry per table of a schema-version log."""
    return log.groupBy("table_name").agg(F.max_by(F.struct("version", "applied_by", "notes", "applied_at"), "applied_at").alias("_r")).select(
        "table_name", "_r.*"
    )
