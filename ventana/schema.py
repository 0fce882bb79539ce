"""The stored sales-ledger schema and the layout expected of uploaded CSV files."""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(15, 4)

# The 39 ledger columns, in stored order: (name, type).  Only ``id`` is not nullable.
LEDGER_FIELDS: list[tuple[str, T.DataType]] = [
    ("id", T.LongType()),
    ("uploaded_at", T.TimestampNTZType()),
    ("filename", T.StringType()),
    ("fecha", T.StringType()),
    ("tipo_de_venta", T.StringType()),
    ("documento", T.StringType()),
    ("factura", T.StringType()),
    ("codigo", T.StringType()),
    ("cliente", T.StringType()),
    ("tipo_de_cliente", T.StringType()),
    ("sku", T.StringType()),
    ("articulo", T.StringType()),
    ("proveedor", T.StringType()),
    ("almacen", T.StringType()),
    ("cantidad", MONEY),
    ("um", T.StringType()),
    ("p_venta", MONEY),
    ("c_unit", MONEY),
    ("venta", MONEY),
    ("costo", MONEY),
    ("mb", MONEY),
    ("mb_percent", T.StringType()),
    ("sociedad", T.StringType()),
    ("bc", T.StringType()),
    ("bt", T.StringType()),
    ("bu", T.StringType()),
    ("bs", T.StringType()),
    ("comercial", T.StringType()),
    ("tipo_cliente", T.StringType()),
    ("categoria", T.StringType()),
    ("supercategoria", T.StringType()),
    ("cruce", T.StringType()),
    ("client_name", T.StringType()),
    ("client_type", T.StringType()),
    ("executive", T.StringType()),
    ("product", T.StringType()),
    ("value", T.DoubleType()),
    ("date", T.TimestampNTZType()),
    ("description", T.StringType()),
]

LEDGER_COLUMNS = [name for name, _ in LEDGER_FIELDS]
LEDGER_TYPES = dict(LEDGER_FIELDS)

LEDGER_SCHEMA = T.StructType(
    [T.StructField(name, dtype, nullable=(name != "id")) for name, dtype in LEDGER_FIELDS]
)

# The 29 CSV headers an upload is expected to carry, in their documented order,
# each with the ledger column it fills.  Header matching is exact and case-sensitive.
CSV_HEADER_TO_COLUMN: list[tuple[str, str]] = [
    ("Fecha", "fecha"),
    ("Tipo de Venta", "tipo_de_venta"),
    ("Documento", "documento"),
    ("Factura", "factura"),
    ("Codigo", "codigo"),
    ("Cliente", "cliente"),
    ("Tipo de Cliente", "tipo_de_cliente"),
    ("SKU", "sku"),
    ("Articulo", "articulo"),
    ("Proveedor", "proveedor"),
    ("Almacen", "almacen"),
    ("Cantidad", "cantidad"),
    ("U.M.", "um"),
    ("P. Venta", "p_venta"),
    ("C. Unit", "c_unit"),
    ("Venta", "venta"),
    ("Costo", "costo"),
    ("MB", "mb"),
    ("%MB", "mb_percent"),
    ("Sociedad", "sociedad"),
    ("BC", "bc"),
    ("BT", "bt"),
    ("BU", "bu"),
    ("BS", "bs"),
    ("Comercial", "comercial"),
    ("Tipo_Cliente", "tipo_cliente"),
    ("CATEGORIA", "categoria"),
    ("SUPERCATEGORIA", "supercategoria"),
    ("CRUCE", "cruce"),
]
EXPECTED_HEADERS = [h for h, _ in CSV_HEADER_TO_COLUMN]
MEASURE_COLUMNS = ["cantidad", "p_venta", "c_unit", "venta", "costo", "mb"]

# Cell texts read as "no value" in an upload (matched exactly, case-sensitive):
# the empty string plus the usual spreadsheet and dataframe null spellings.
NA_TOKENS = [
    "", "NA", "N/A", "n/a", "null", "NULL", "None", "NONE", "nan", "NaN", "-nan", "-NaN",
    "<NA>", "#NA", "#N/A", "#N/A N/A", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
]

# Placeholders written into the load-time copy columns when the source is missing.
CLIENT_NAME_DEFAULT = "Sin nombre"
CLIENT_TYPE_DEFAULT = "No especificado"
EXECUTIVE_DEFAULT = "No asignado"
PRODUCT_DEFAULT = "No especificado"

# The ten product super-categories the dashboard knows, in catalog order, with the
# display weight the recommendation view shows next to each.
SUPERCATEGORY_CATALOG: list[tuple[str, float]] = [
    ("DISPERSANTES", 0.12),
    ("ENDURECEDORES / CURING AGENTS", 0.11),
    ("LABORATORIO", 0.04),
    ("MODIFICADORES REOLÓGICOS", 0.09),
    ("OTROS", 0.02),
    ("PIGMENTOS / EFECTOS", 0.16),
    ("PLASTIFICANTES", 0.08),
    ("PRESERVANTES", 0.06),
    ("RESINAS / AGLUTINANTES", 0.18),
    ("SOLVENTES", 0.14),
]
