"""Landing a folder of order JSON files as the raw order table."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import types as T

from ordermill.layout import ORDER, RAW_ORDER
from ordermill.operators import quality as Q
from ordermill.plans import refresh
from ordermill.sources.files import order_json_fields, read_typed_order_json
from ordermill.sources.tables import LayerStore, StagedTable

NUMBERS = {"Discount": T.DoubleType(), "Price": T.DoubleType(), "Profit": T.DoubleType(), "Quantity": T.LongType(), "Row ID": T.LongType()}
ORDER_FILE_SCHEMA = T.StructType([T.StructField(f, NUMBERS.get(f, T.StringType())) for f in ORDER.fields])


def land_order_files(store: LayerStore, path: str) -> StagedTable:
    """Replace the raw order table with the distinct records of all order JSON files under ``path``.

    Types are fixed, not inferred, so text that looks like a number stays text. With a fixed schema
    alone, a misspelt field would turn into NULLs and an extra one would vanish; the field names of
    all files are therefore compared with the expected ones first. The table stays as it was if
    there are no records, if any name is missing, extra or misspelt, or if a value has the wrong type.
    """
    try:
        found = order_json_fields(store.spark, path)
    except AnalysisException as exc:
        if exc.getCondition() != "COLUMN_ALREADY_EXISTS":
            raise
        detail = f"{ORDER.name}.{Q.HEADER_CONTRACT} (field names differ only in case)"
        raise Q.QualityGateError(f"stage {RAW_ORDER} failed check: {detail}") from exc
    if not found:
        Q.enforce(RAW_ORDER, [(ORDER.name, Q.NOT_EMPTY, None, 1)])
    Q.enforce(RAW_ORDER, [(ORDER.name, Q.HEADER_CONTRACT, None, Q.header_contract_violations(found, ORDER.fields))])
    store.create_namespaces()
    records = read_typed_order_json(store.spark, path, ORDER_FILE_SCHEMA)
    return refresh.land(store, RAW_ORDER, records, ORDER, ORDER.fields, dedupe=True)
