"""SQL views that expose warehouse tables by their qualified names, such as ``dw.dim_country``."""

from collections import defaultdict

from pyspark.sql.types import StructType

from starmart.sources.warehouse import TOMBSTONE_COLUMN, TableReader, Table, Warehouse


def register_views(warehouse: Warehouse) -> None:
    """Create a catalog database per warehouse layer and a view of each table's current snapshot.

    With a metastore the views persist across sessions; register them again after every load.
    """
    spark = warehouse.spark
    snapshot = warehouse.snapshot()
    for name in snapshot.names():
        layer, _, table = name.partition(".")
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(layer)}")
        build_query = (
            _select_latest_rows if snapshot.entry(name).keys else _select_current_files
        )
        query = build_query(snapshot, Table(name))
        spark.sql(
            f"CREATE OR REPLACE VIEW {_quote_identifier(layer)}.{_quote_identifier(table)} AS {query}"
        )


def _select_current_files(stored: TableReader, table: Table) -> str:
    """Build a query that unions the active partitions of each version directory."""
    schema = stored.schema(table)
    predicates_by_version = defaultdict(list)
    for part in stored.parts(table):
        value = "NULL" if part.value is None else part.value
        predicate = (
            f"{_quote_identifier(part.column)} <=> {value}" if part.column else "true"
        )
        predicates_by_version[part.version].append(predicate)
    selects = [
        f"SELECT {_build_select_list(schema)} FROM parquet.{_quote_identifier(stored.url(table.name, version))} "
        f"WHERE {' OR '.join(predicates)}"
        for version, predicates in predicates_by_version.items()
    ]
    return (
        " UNION ALL ".join(selects)
        or f"SELECT {_build_select_list(schema, 'NULL')} WHERE false"
    )


def _select_latest_rows(stored: TableReader, table: Table) -> str:
    """Build a query that unions the delta layers, excluding tombstones and superseded rows."""
    paths = [stored.url(table.name, part.path) for part in stored.parts(table)]
    layers = [f"parquet.{_quote_identifier(path)}" for path in paths]
    join_keys = ", ".join(map(_quote_identifier, stored.entry(table.name).keys))
    selects = []
    for index, path in enumerate(paths):
        anti_joins = (
            f" ANTI JOIN {layer} USING ({join_keys})" for layer in layers[index + 1 :]
        )
        has_tombstones = TOMBSTONE_COLUMN in stored.spark.read.parquet(path).columns
        selects.append(
            f"SELECT {_build_select_list(stored.schema(table))} FROM {layers[index]}{''.join(anti_joins)} "
            f"WHERE {TOMBSTONE_COLUMN if has_tombstones else 'NULL'} IS NULL"
        )
    return " UNION ALL ".join(selects)


def _build_select_list(schema: StructType, value: str | None = None) -> str:
    return ", ".join(
        f"CAST({value or _quote_identifier(field.name)} AS {field.dataType.simpleString()}) "
        f"AS {_quote_identifier(field.name)}"
        for field in schema
    )


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
